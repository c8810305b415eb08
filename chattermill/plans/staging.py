"""Helpers for running a streaming job on a stored table."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.session import cores
from chattermill.settings import Settings, load_settings
from chattermill.sources.playback import Playback, files_per_batch, write_split_files
from chattermill.sources.tables import underutilizes_cores, read_table, table_path
from chattermill.sources.topics import FolderTopic
from chattermill.storage import files
from chattermill.storage.scratch import new_folder, temporary_folder

STOP_AT = datetime(2025, 4, 1, tzinfo=UTC)
"""Default arrival-time cutoff for the first run of a job that is stopped and restarted."""

UNLIMITED_FILES_PER_BATCH = 2**31 - 1
"""A per-batch file limit high enough that a playback directory is never split across micro-batches."""

# Read each stored table or delivery as a single micro-batch, so none of its records can make another one late.
_UNLIMITED_BATCH_SIZE = 1 << 62
# This many bytes of stored messages produce up to about a million (word, window) counters.
_BYTES_PER_WORD_PARTITION = 8 << 20


def write_job_properties(
    spark: SparkSession, data_dir: str, table: str, chosen: Mapping[str, object]
) -> str:
    """Write a properties file with a new work directory and core-based partition counts, and return its path."""
    stored_bytes = files.size_of(spark, table_path(data_dir, table))
    work_dir = new_folder(spark, "job")
    properties = {
        "topic": "statuses",
        "wc-topic": "top-words",
        "work.dir": work_dir,
        "source.partitions": (
            cores(spark) if underutilizes_cores(spark, stored_bytes) else ""
        ),
        "state.partitions": cores(spark),
        "batch.max.bytes": _UNLIMITED_BATCH_SIZE,
        "trigger.interval.ms": 0,
        **chosen,
    }
    path = f"{work_dir}/job.properties"
    files.write_text(
        spark, path, "".join(f"{key}: {value}\n" for key, value in properties.items())
    )
    return path


def build_job_settings(
    spark: SparkSession, data_dir: str, table: str, chosen: Mapping[str, object]
) -> Settings:
    """Write a properties file with ``write_job_properties`` and load it as ``Settings``."""
    return load_settings(spark, write_job_properties(spark, data_dir, table, chosen))


def word_state_settings(
    spark: SparkSession, data_dir: str, table: str
) -> dict[str, str]:
    """Size ``state.partitions`` for a word count. All windows are open at once, so state grows with the table."""
    partitions_per_core = (
        files.size_of(spark, table_path(data_dir, table))
        // (cores(spark) * _BYTES_PER_WORD_PARTITION)
        + 1
    )
    return {"state.partitions": str(partitions_per_core * cores(spark))}


def deliveries(
    spark: SparkSession, data_dir: str, stop_at: datetime, **chosen: str
) -> Iterator[Settings]:
    """Load a new topic in two deliveries, split at ``stop_at``, and yield the job settings after each."""
    records_df = read_table(spark, data_dir, "topic_records")
    is_before_cutoff = F.col("appended_at") < stop_at
    with temporary_folder(spark, "topic") as path:
        settings = build_job_settings(
            spark, data_dir, "topic_records", {"topic.path": path, **chosen}
        )
        for delivery_df in (
            records_df.filter(is_before_cutoff),
            records_df.filter(~is_before_cutoff),
        ):
            FolderTopic(spark, path).restore(delivery_df)
            yield settings


@contextmanager
def in_order(rows: DataFrame, batches: int, order: Sequence[str]) -> Iterator[Playback]:
    """Yield an ordered ``Playback`` of ``rows``, backed by a temporary directory that is removed on exit."""
    with temporary_folder(rows.sparkSession, "playback") as temp_dir:
        yield Playback.prepare(rows, temp_dir, batches, order)


@contextmanager
def in_any_batches(
    spark: SparkSession, data_dir: str, table: str, batches: int
) -> Iterator[tuple[str, int]]:
    """Yield a table path and its file count per micro-batch. The table is copied only if it has too few files."""
    df = read_table(spark, data_dir, table)
    if batch_files := files_per_batch(df, batches):
        yield table_path(data_dir, table), batch_files
    else:
        with temporary_folder(spark, "playback") as temp_dir:
            split_df = write_split_files(df, f"{temp_dir}/rows", batches * cores(spark))
            yield f"{temp_dir}/rows", max(files_per_batch(split_df, batches), 1)
