"""Queries that backfill archives and maintain the archive stored in ``archive_lines``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chattermill.analytics.trends import top_words_overall
from chattermill.maintenance import archives
from chattermill.maintenance.topics import restore_topic
from chattermill.operators.feed import get_deleted_ids
from chattermill.operators.messages import parse_archived_messages, parse_messages
from chattermill.plans.staging import build_job_settings
from chattermill.sinks.archive import write_archive
from chattermill.sources.tables import read_repartitioned, read_table
from chattermill.sources.topics import open_topic
from chattermill.storage.scratch import materialize, new_folder, temporary_folder

TABLE = "archive_lines"


def archive_by_language(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = ("en", "es", "ja")
) -> DataFrame:
    """Archive the stored topic, partitioned by profile language and event minute, and list the partitions."""
    records = read_repartitioned(spark, data_dir, "topic_records")
    return archives.build_inventory(
        archives.backfill(records, new_folder(spark, "archive"), languages)
    )


def archive_compact_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact minute files into hourly partitions, drop truncated and duplicate lines, and reconcile line counts."""
    compacted = archives.compact_hourly(
        read_repartitioned(spark, data_dir, TABLE), new_folder(spark, "archive")
    )
    return archives.compaction_report(read_table(spark, data_dir, TABLE), compacted)


def archive_rebucket_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the archive from processing-time to event-time minutes, and count the lines that moved."""
    lines = read_repartitioned(spark, data_dir, TABLE)
    return archives.build_repartition_report(
        lines, archives.repartition_by_event_time(lines, new_folder(spark, "archive"))
    )


def archive_range_top_words(
    spark: SparkSession,
    data_dir: str,
    first: str = "2025-03-31-19-00",
    last: str = "2025-03-31-19-59",
    size: int = 100,
) -> DataFrame:
    """Write the archive to files and return the most frequent words in partitions ``first`` through ``last``."""
    archive = write_archive(
        read_table(spark, data_dir, TABLE), new_folder(spark, "archive")
    )
    return top_words_overall(
        parse_archived_messages(archive.lines_between(first, last)), size
    )


def archive_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive to files and purge the messages referenced by the feed's delete notices.

    The original files containing those messages are deleted.
    """
    status_ids = get_deleted_ids(read_table(spark, data_dir, "feed_lines"))
    with temporary_folder(spark, "archive") as temp_dir:
        original = write_archive(read_table(spark, data_dir, TABLE), temp_dir)
        purged = archives.purge_statuses(
            original, status_ids, new_folder(spark, "archive")
        )
        return materialize(archives.build_purge_report(original, purged))


def archive_restore_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a topic from the archive, deduplicated and in event-time order, and read it back."""
    settings = build_job_settings(spark, data_dir, TABLE, {})
    topic = open_topic(spark, settings, settings.restore_topic)
    lines = read_repartitioned(spark, data_dir, TABLE)
    restore_topic(
        lines, topic, settings.restore_partitions, settings.folder("restore-quarantine")
    )
    restored = parse_messages(topic.read())
    return restored.selectExpr(
        "record_id AS line_id", "payload", "event_ms", "partition_id", "log_offset"
    )
