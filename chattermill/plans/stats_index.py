"""Queries that repair, export and analyse the statistics index in ``stats_docs``.

If replays left duplicate documents for a window and language, the most recently written one is used.
"""

from pyspark.sql import DataFrame, SparkSession

from chattermill.analytics import language_stats
from chattermill.maintenance.indexes import export_documents, upsert_counts, read_export
from chattermill.sinks.index import FolderIndex
from chattermill.sources.tables import read_repartitioned, read_table
from chattermill.storage.folders import write_table
from chattermill.storage.scratch import new_folder

TABLE = "stats_docs"


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_stats.get_latest_counts(read_table(spark, data_dir, TABLE))


def stats_index_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index deduplicated by window and language, and report how much the duplicates differed."""
    deduplicated_df = language_stats.get_latest_documents(
        read_table(spark, data_dir, TABLE)
    )
    return write_table(deduplicated_df, new_folder(spark, "repaired-index"))


def stats_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert counts recomputed from the stored topic into the index and return the outcome for each document."""
    index = FolderIndex(spark, new_folder(spark, "index"))
    index.upsert(_counts(spark, data_dir))
    return upsert_counts(
        index,
        language_stats.recompute_counts(
            read_repartitioned(spark, data_dir, "topic_records")
        ),
    )


def stats_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index as JSON Lines with stable IDs, so that loading the export is idempotent."""
    path = new_folder(spark, "export")
    export_documents(_counts(spark, data_dir), path)
    return read_export(spark, path)


def stats_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outages in the index as time ranges that need a backfill."""
    return language_stats.detect_outages(read_table(spark, data_dir, TABLE))


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the counts by minute, hour and day into a table partitioned by grain."""
    return write_table(
        language_stats.compute_rollups(_counts(spark, data_dir)),
        new_folder(spark, "rollups"),
        ["grain"],
    )


def dashboard_language_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked chart data: messages per minute for the top five languages and all others combined."""
    return language_stats.build_stacked_timeline(_counts(spark, data_dir))


def language_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows where a language's count is at least 2.5 times its trailing five-minute mean."""
    return language_stats.detect_spikes(_counts(spark, data_dir))
