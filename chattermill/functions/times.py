"""Helpers for epoch milliseconds and UTC timestamp strings, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chattermill.functions.columns import ColumnOrName, to_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

MAX_ABS_EVENT_MS = 4 * 10**15
"""Maximum event-time offset from the epoch, about 126,000 years. Spark streaming cannot handle a wider range."""

# Just below the limit of a 64-bit microsecond timestamp.
_MAX_TIMESTAMP_MS = 9 * 10**15

_CREATED_AT_PATTERN = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (\w{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
)


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``. Negative values round toward negative infinity."""
    return to_column(value) - F.pmod(value, F.lit(step))


def is_valid_event_time(event_ms: ColumnOrName) -> Column:
    """Check whether an event time is in range for windowing. Batch and streaming jobs share this rule."""
    return to_column(event_ms).between(-MAX_ABS_EVENT_MS, MAX_ABS_EVENT_MS)


def format_utc(epoch_ms: ColumnOrName, pattern: str) -> Column:
    """Format epoch milliseconds in UTC without truncating long years; null if outside the timestamp range."""
    # date_format always uses the session time zone, whereas to_csv accepts an explicit one.
    options = {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    formatted = F.replace(
        F.to_csv(F.struct(F.timestamp_millis(epoch_ms)), options), F.lit("+")
    )
    return F.when(
        to_column(epoch_ms).between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), formatted
    )


def minute_name(epoch_ms: ColumnOrName) -> Column:
    """The name of an instant's minute folder, such as ``2025-04-01-00-05``."""
    return format_utc(epoch_ms, "yyyy-MM-dd-HH-mm")


def hour_name(epoch_ms: ColumnOrName) -> Column:
    """The name of an instant's hour folder, such as ``2025-04-01-00``."""
    return format_utc(epoch_ms, "yyyy-MM-dd-HH")


def parse_utc(spelled: ColumnOrName, pattern: str) -> Column:
    """Parse a UTC timestamp string to epoch milliseconds; null if invalid. ``pattern`` must not include a zone."""
    return F.unix_millis(
        F.try_to_timestamp(F.concat(spelled, F.lit(" Z")), F.lit(f"{pattern} X"))
    )


def parse_created_at(spelled: ColumnOrName) -> Column:
    """Parse a timestamp like ``Tue Apr 01 00:05:30 +0000 2025`` to epoch milliseconds; null if invalid."""
    without_weekday = F.regexp_extract(spelled, _CREATED_AT_PATTERN, 1)
    return F.unix_millis(
        F.try_to_timestamp(without_weekday, F.lit("MMM dd HH:mm:ss Z yyyy"))
    )
