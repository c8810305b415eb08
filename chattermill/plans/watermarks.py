"""Queries that measure late data in ``topic_records`` and the effect of watermarks on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chattermill.analytics import lateness
from chattermill.analytics.estimates import estimate_delay_quantiles
from chattermill.sources.tables import read_repartitioned


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "topic_records")


def lang_counts_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language counts of a record-at-a-time run and the number of records its watermark drops."""
    return lateness.count_kept_and_dropped(_read_records(spark, data_dir))


def top_words_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ten word lists of a record-at-a-time run. Late records count only in windows still open."""
    return lateness.compute_on_time_top_words(_read_records(spark, data_dir))


def top_words_lost_to_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words in each window's true top ten that a live run misses because of late records."""
    return lateness.find_missed_top_words(_read_records(spark, data_dir))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that arrived behind the 60-second watermark and the windows each one missed."""
    return lateness.find_late_records(_read_records(spark, data_dir))


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    delays_s: Sequence[int] = (0, 10, 30, 60, 120, 300, 900),
) -> DataFrame:
    """Evaluate the impact of each candidate watermark delay on the language statistics."""
    return lateness.evaluate_watermark_delays(_read_records(spark, data_dir), delays_s)


def watermark_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each minute, which partition holds back the watermark and how many partitions are lagging."""
    return lateness.compute_partition_watermarks(_read_records(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of topic arrival delay per partition and hour."""
    return estimate_delay_quantiles(_read_records(spark, data_dir))
