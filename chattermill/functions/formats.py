"""Expressions for the two published formats: top-words messages and statistics documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chattermill.functions.columns import ColumnOrName
from chattermill.functions.times import format_utc, parse_utc

_LABEL_AFTER_WEEKDAY = "MMM dd HH:mm:ss 'UTC' yyyy"
_LABEL_LENGTH = len("Tue Apr 01 00:05:30 UTC 2025")
_BEFORE_ENTRIES, _AFTER_ENTRIES = ",[(", ")])"


def top_words_message(label_ms: ColumnOrName, entries: ColumnOrName) -> Column:
    """Format an array of ``(word, n)`` as ``D - (D,[(word,n), (word,n)])``, where D is the timestamp label."""
    label = format_utc(label_ms, f"EEE {_LABEL_AFTER_WEEKDAY}")
    pairs = F.transform(
        entries,
        lambda entry: F.concat(
            F.lit("("), entry["word"], F.lit(","), entry["n"], F.lit(")")
        ),
    )
    return F.concat(
        label, F.lit(" - ("), label, F.lit(",["), F.array_join(pairs, ", "), F.lit("])")
    )


def parse_top_words_label(message: ColumnOrName) -> Column:
    """Parse the leading timestamp of a top-words message to epoch milliseconds; null if missing or invalid."""
    return parse_utc(F.substring(message, 5, _LABEL_LENGTH - 4), _LABEL_AFTER_WEEKDAY)


def parse_top_words_entries(message: ColumnOrName) -> Column:
    """Parse the ``(word, n)`` entries of a top-words message. The result is undefined for malformed input.

    Words may contain commas and brackets but never spaces, so ``), (`` is an unambiguous delimiter.
    """

    def parse_entry(text: Column) -> Column:
        count_text = F.substring_index(text, ",", -1)
        word = F.left(text, F.length(text) - F.length(count_text) - 1)
        return F.struct(word.alias("word"), count_text.try_cast("bigint").alias("n"))

    body_start = F.instr(message, _BEFORE_ENTRIES) + len(_BEFORE_ENTRIES)
    body = F.substring(
        message, body_start, F.length(message) - len(_AFTER_ENTRIES) - body_start + 1
    )
    return F.transform(F.split(body, r"\), \("), parse_entry)


def stats_document_id(key: ColumnOrName = "lang") -> Column:
    """Build the statistics document ID from the window start and key. Writes to the same ID replace the document."""
    return F.concat_ws("-", "window_start_ms", key)


def stats_document_fields() -> list[Column]:
    """Map ``doc_count``, ``lang`` and ``window_start_ms`` to the fields of a statistics document."""
    return [
        F.col("doc_count").alias("count"),
        F.col("lang"),
        F.col("window_start_ms").alias("window-start"),
    ]
