"""Analyse late data by simulating a per-record watermark over the stored topic.

Valid records are ordered across all partitions by ``appended_at``, then ``record_id``; partition and
offset break ties between null or equal ids. A record's watermark is the maximum event time of all
prior records minus the delay; the first record has no watermark.
A record is dropped from every window whose last millisecond is at or before its watermark.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattermill.analytics.trends import top_words
from chattermill.functions.times import MINUTE_MS, SECOND_MS, floor_to
from chattermill.operators.messages import parse_messages, filter_valid
from chattermill.operators.running import with_row_number, preceding_max
from chattermill.operators.windows import LANGUAGE_WINDOWS, WORD_WINDOWS, SlidingWindows
from chattermill.storage.scratch import materialize, materialize_with_metrics

WATERMARK_DELAY_MS = MINUTE_MS


def with_prior_max_event_time(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid records with ``record_id``, ``event_ms``, ``extra_cols`` and an added ``newest_before_ms``."""
    arrivals = filter_valid(parse_messages(records)).select(
        F.unix_micros("appended_at").alias("arrival_us"),
        F.zeroifnull("record_id").alias("id_order"),
        *["partition_id", "log_offset", "record_id", "event_ms", *extra_cols],
    )
    order_cols = ["arrival_us", "id_order", "partition_id", "log_offset"]
    return preceding_max(arrivals, order_cols, F.col("event_ms"), "newest_before_ms")


def watermark(delay_ms: int) -> Column:
    """Return the watermark at arrival for a row from ``with_prior_max_event_time``."""
    return F.col("newest_before_ms") - delay_ms


def missed(windows: SlidingWindows, delay_ms: int = WATERMARK_DELAY_MS) -> Column:
    """Return the number of windows that a row from ``with_prior_max_event_time`` arrived too late for."""
    return windows.missed("event_ms", watermark(delay_ms))


def find_late_records(
    records: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return records older than their watermark, with the language and word windows each one missed."""
    return (
        with_prior_max_event_time(records)
        .filter(F.col("event_ms") < watermark(delay_ms))
        .select(
            "record_id",
            "event_ms",
            watermark(delay_ms).alias("watermark_ms"),
            (watermark(delay_ms) - F.col("event_ms")).alias("lateness_ms"),
            (missed(LANGUAGE_WINDOWS, delay_ms) > 0).alias("missed_tumbling"),
            missed(WORD_WINDOWS, delay_ms).alias("missed_sliding"),
        )
    )


def count_kept_and_dropped(
    records: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Count on-time and dropped records for each window and language."""
    is_dropped = missed(LANGUAGE_WINDOWS, delay_ms) > 0
    return (
        with_prior_max_event_time(records, "lang")
        .filter(F.isnotnull("lang"))
        .groupBy(
            LANGUAGE_WINDOWS.last_start("event_ms").alias("window_start_ms"), "lang"
        )
        .agg(
            F.count_if(~is_dropped).alias("kept"),
            F.count_if(is_dropped).alias("dropped"),
        )
    )


def compute_on_time_top_words(
    records: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return the top words per window, counting only records that arrived before the window closed."""
    messages = with_prior_max_event_time(records, "lang", "text").filter(
        F.isnotnull("lang")
    )
    return top_words(messages, missed=missed(WORD_WINDOWS, delay_ms))


def find_missed_top_words(
    records: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return the top words of the complete data that are missing from ``compute_on_time_top_words``."""
    messages = with_prior_max_event_time(records, "lang", "text").filter(
        F.isnotnull("lang")
    )
    on_time = top_words(messages, missed=missed(WORD_WINDOWS, delay_ms))
    return (
        top_words(messages)
        .join(on_time.hint("merge"), ["label_ms", "word"], "left_anti")
        .select(*on_time.columns)
    )


def evaluate_watermark_delays(records: DataFrame, delays_s: Sequence[int]) -> DataFrame:
    """For each candidate delay, report how many countable records would be late and how many would be dropped."""

    def build_delay_metrics(delay_s: int) -> Column:
        delay_ms = delay_s * SECOND_MS
        return F.struct(
            F.lit(delay_s).alias("delay_s"),
            F.count("*").alias("records"),
            F.count_if(F.col("event_ms") < watermark(delay_ms)).alias("late"),
            F.count_if(missed(LANGUAGE_WINDOWS, delay_ms) > 0).alias("dropped"),
        )

    return (
        with_prior_max_event_time(records, "lang")
        .filter(F.isnotnull("lang"))
        .agg(F.array(*map(build_delay_metrics, delays_s)).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("dropped_share", F.try_divide("dropped", "records"))
    )


def compute_partition_watermarks(
    records: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return the watermark skew across partitions at the end of each minute with arrivals.

    Records are pre-aggregated to one row per partition and minute, so hot partitions do not cause
    data skew. Each row is forward-filled until the partition's next row.
    """
    partition_minutes = materialize(
        filter_valid(parse_messages(records))
        .groupBy(
            "partition_id",
            floor_to(F.unix_millis("appended_at"), MINUTE_MS).alias("minute_ms"),
        )
        .agg(F.max("event_ms").alias("newest_ms"))
    )
    minutes, metrics = materialize_with_metrics(
        with_row_number(
            partition_minutes.select("minute_ms").distinct(), ["minute_ms"], "step"
        ),
        steps=F.count("*"),
    )
    partition_window = Window.partitionBy("partition_id").orderBy("step")
    watermarks = partition_minutes.join(minutes, "minute_ms").select(
        "partition_id",
        (F.max("newest_ms").over(partition_window) - delay_ms).alias("watermark_ms"),
        F.sequence(
            "step", F.lead("step", 1, metrics["steps"] + 1).over(partition_window) - 1
        ).alias("steps"),
    )
    return (
        watermarks.select(
            "partition_id", "watermark_ms", F.explode("steps").alias("step")
        )
        .withColumn("high_ms", F.max("watermark_ms").over(Window.partitionBy("step")))
        .groupBy("step", "high_ms")
        .agg(
            F.count("*").alias("partitions"),
            F.min("watermark_ms").alias("low_ms"),
            F.min(F.struct("watermark_ms", "partition_id"))["partition_id"].alias(
                "slowest_partition"
            ),
            F.count_if(F.col("watermark_ms") < F.col("high_ms") - delay_ms).alias(
                "behind"
            ),
        )
        .join(minutes, "step")
        .select(
            "minute_ms",
            "partitions",
            "low_ms",
            "high_ms",
            "slowest_partition",
            "behind",
        )
    )
