"""Queries that run the other streaming jobs on stored tables: language count variants, profiles and retractions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chattermill.plans.staging import (
    STOP_AT,
    UNLIMITED_FILES_PER_BATCH,
    deliveries,
    in_any_batches,
    in_order,
    build_job_settings,
)
from chattermill.settings import STATS
from chattermill.sinks.index import open_stats_index
from chattermill.sources.tables import read_table, stream_table, table_path
from chattermill.streaming.control import await_queries
from chattermill.streaming.etl import EtlJob
from chattermill.streaming.language_counts import (
    LosslessCountsJob,
    start_corrected_counts,
    start_distinct_counts,
)
from chattermill.streaming.profiles import open_profile_table, start_profile_upserts
from chattermill.streaming.retractions import RetractionJob


def stream_lang_counts_live(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Replay the topic as micro-batches in arrival order and return the language counts for closed windows."""
    records_df = read_table(spark, data_dir, "topic_records")
    with in_order(
        records_df, batches, ["unix_micros(appended_at)", "record_id"]
    ) as playback:
        overrides = {"topic.path": playback.path, "outputs": STATS}
        job = EtlJob(
            spark, build_job_settings(spark, data_dir, "topic_records", overrides)
        )
        playback.play(job.start_windows())
    return job.index.read()


def stream_lang_counts_corrected(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Index counts immediately, correct them for ten minutes, and return each with its ``first_count`` at the stop."""
    snapshots = []
    for settings in deliveries(spark, data_dir, stop_at):
        await_queries(start_corrected_counts(spark, settings, drain=True))
        snapshots.append(open_stats_index(spark, settings).read())
    first_df, final_df = snapshots
    return final_df.join(
        first_df.withColumnRenamed("doc_count", "first_count"),
        ["window_start_ms", "lang"],
        "left",
    )


def stream_late_side_output(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Run the language count across a restart and return the side output of records too late to be counted."""
    for settings in deliveries(spark, data_dir, stop_at):
        job = LosslessCountsJob(spark, settings)
        await_queries(job.start(drain=True))
    return job.too_late().select(
        "record_id", "lang", "event_ms", "window_start_ms", "watermark_ms"
    )


def stream_dedupe_lang_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the statuses, deduplicate redelivered records, and return the language counts for closed windows."""
    settings = build_job_settings(spark, data_dir, "statuses", {})
    statuses_df = stream_table(spark, table_path(data_dir, "statuses"), "statuses")
    await_queries(start_distinct_counts(statuses_df, settings, drain=True))
    return open_stats_index(spark, settings).read()


def stream_author_profile_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Stream the statuses in micro-batches, upsert each account's latest profile, and return the profile table."""
    settings = build_job_settings(spark, data_dir, "statuses", {})
    with in_any_batches(spark, data_dir, "statuses", batches) as (path, batch_files):
        statuses_df = stream_table(spark, path, "statuses", batch_files)
        await_queries(start_profile_upserts(statuses_df, settings, drain=True))
    return open_profile_table(spark, settings).read()


def stream_retract_deleted(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Replay the feed in order and return retractions for messages with a delete notice within an hour."""
    feed_df = read_table(spark, data_dir, "feed_lines")
    with in_order(
        feed_df, batches, ["unix_micros(received_at)", "line_id"]
    ) as playback:
        overrides = {
            "feed.path": playback.path,
            "feed.format": "parquet",
            "batch.max.files": UNLIMITED_FILES_PER_BATCH,
        }
        job = RetractionJob(
            spark,
            build_job_settings(
                spark, data_dir, "feed_lines", overrides | {"source.partitions": ""}
            ),
        )
        playback.play(job.start())
    return job.retractions()
