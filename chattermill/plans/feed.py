"""Ingestion and metrics queries for the raw feed in ``feed_lines``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chattermill.analytics.throughput import (
    compute_coverage_by_minute,
    compute_rates_by_minute,
    compute_rates_every_n,
)
from chattermill.plans.staging import (
    in_any_batches,
    build_job_settings,
    write_job_properties,
)
from chattermill.sources.feed import write_landing_zone
from chattermill.sources.tables import read_repartitioned, read_table, table_path
from chattermill.storage.scratch import temporary_folder
from chattermill.streaming.control import await_queries
from chattermill.streaming.feed_census import open_census_table, start_feed_census
from chattermill.streaming.ingest import run_ingest

TABLE = "feed_lines"


def ingest_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the topic records: unmodified feed lines that are JSON objects with ``text``."""
    feed_config = {"feed.path": table_path(data_dir, TABLE), "feed.format": "parquet"}
    job = run_ingest(
        spark, write_job_properties(spark, data_dir, TABLE, feed_config), drain=True
    )
    return job.topic.read().select("record_id", "payload").toDF("line_id", "payload")


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Run the ingest job in several micro-batches and aggregate its logged line, byte and rate metrics."""
    with in_any_batches(spark, data_dir, TABLE, batches) as (path, batch_files):
        feed_config = {
            "feed.path": path,
            "feed.format": "parquet",
            "batch.max.files": batch_files,
            "source.partitions": "",
        }
        return run_ingest(
            spark, write_job_properties(spark, data_dir, TABLE, feed_config), drain=True
        ).totals()


def feed_message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as JSON Lines files, stream them, and count statuses, notices and invalid lines per hour."""
    with temporary_folder(spark, "landing") as temp_dir:
        settings = build_job_settings(
            spark,
            data_dir,
            TABLE,
            {"feed.path": f"{temp_dir}/feed", "source.partitions": ""},
        )
        write_landing_zone(read_table(spark, data_dir, TABLE), settings.feed_path)
        await_queries(start_feed_census(spark, settings, drain=True))
    return open_census_table(spark, settings).read()


def throughput_every_n(
    spark: SparkSession, data_dir: str, intervals: Sequence[int] = (5000, 20)
) -> DataFrame:
    """Compute the ingest rate over each interval of n accepted lines, using the stored receipt timestamps."""
    return compute_rates_every_n(read_repartitioned(spark, data_dir, TABLE), intervals)


def throughput_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count, byte count and peak second of each minute, for sizing the topic."""
    return compute_rates_by_minute(read_repartitioned(spark, data_dir, TABLE))


def feed_coverage_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute feed coverage from the number of withheld messages reported in limit notices."""
    return compute_coverage_by_minute(read_repartitioned(spark, data_dir, TABLE))
