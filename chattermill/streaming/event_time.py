"""Watermarks and windowed aggregations over a stream's ``event_ms``.

Spark's initial watermark is the epoch, so earlier timestamps would always be treated as late. To avoid this, event
times are shifted forward by a fixed number of years. Results always contain the original times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.functions.columns import alias_columns
from chattermill.functions.times import DAY_MS, is_valid_event_time
from chattermill.operators.windows import SlidingWindows

# The Gregorian calendar repeats every 400 years (146,097 days), so the shift preserves the month, day and time.
_TIME_SHIFT_YEARS = 130_000
_TIME_SHIFT_MS = _TIME_SHIFT_YEARS // 400 * 146_097 * DAY_MS


def with_watermark(events: DataFrame, delay_ms: int) -> DataFrame:
    """Filter by ``is_valid_event_time`` and add a shifted ``event_time`` with a watermark delay of ``delay_ms``."""
    event_time = F.timestamp_millis(F.col("event_ms") + _TIME_SHIFT_MS)
    shifted = events.filter(is_valid_event_time("event_ms")).withColumn(
        "event_time", event_time
    )
    return shifted.withWatermark("event_time", f"{delay_ms} milliseconds")


def unshift_timestamp(shifted_timestamp: str) -> str | None:
    """Undo the shift on an ISO timestamp from a progress report. Return None if the watermark has not advanced yet."""
    year, _, rest = shifted_timestamp.partition("-")
    return None if int(year) == 1970 else f"{int(year) - _TIME_SHIFT_YEARS:04d}-{rest}"


def assign_windows(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Expand each watermarked row into one row per ``window`` containing it, and add ``window_start_ms``."""
    durations = (
        f"{ms} milliseconds"
        for ms in (windows.size_ms, windows.slide_ms, _TIME_SHIFT_MS % windows.slide_ms)
    )
    windowed = events.withColumn("window", F.window("event_time", *durations))
    return windowed.withColumn(
        "window_start_ms", F.unix_millis("window.start") - _TIME_SHIFT_MS
    )


def count_by_window(
    windowed: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate ``assign_windows`` output into ``window_start_ms``, the keys, the count ``n`` and any extra aggregates.

    State holds one row per key and open window, and is evicted when the window closes.
    """
    grouped = windowed.groupBy("window", "window_start_ms", *keys)
    return grouped.agg(F.count("*").alias("n"), *alias_columns(aggregates)).drop(
        "window"
    )
