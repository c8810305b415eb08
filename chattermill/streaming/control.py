"""Utilities for starting, resuming and awaiting streaming queries."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chattermill.session import cores, scoped_conf
from chattermill.settings import Settings
from chattermill.storage import files

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONFS = {
    "heap": {
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        # Retaining the previous batch would keep the state of just-closed windows in memory.
        "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
    },
    "rocksdb": {
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the row count for progress reports would add a read to every write.
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    },
}
# The local file system already has atomic renames and Hadoop checksums. Spark's default mechanisms
# for both spawn several processes per local file, which takes longer than processing a small batch.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# A loaded state store holds its write buffers, so executor memory would grow with the number of state partitions.
_UNLOAD_STATE_STORES_CONF = {
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
    # Reloading a state store from a changelog would replay every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "false",
}
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Messages are compressed about 10x on disk, and a task holds them decompressed.
_SCAN_BYTES_PER_TASK = 16 << 20
_POLL_SECONDS = 1
_RESULTS_PER_TASK = 200_000


@dataclass(frozen=True)
class Run:
    """A single pass of a job over its source, persisting across stops and restarts.

    Each run has its own checkpoints. Reprocessing creates a new run, so nothing needs to be deleted.
    """

    spark: SparkSession
    settings: Settings
    job: str
    name: str

    @classmethod
    def latest(cls, spark: SparkSession, settings: Settings, job: str) -> "Run | None":
        """Return the job's latest run, or None if it has never been started."""
        run_names = files.list_names(spark, settings.folder("checkpoints", job))
        return cls(spark, settings, job, run_names[-1]) if run_names else None

    @classmethod
    def new(cls, spark: SparkSession, settings: Settings, job: str) -> "Run":
        """Create a run with no progress or state. Subsequent starts of the job resume it."""
        previous_run = cls.latest(spark, settings, job)
        run_number = int(previous_run.name.split("-")[1]) + 1 if previous_run else 1
        name = f"run-{run_number:06d}-{uuid.uuid4().hex[:8]}"
        files.make_folder(spark, settings.folder("checkpoints", job, name))
        return cls(spark, settings, job, name)

    @classmethod
    def resume(cls, spark: SparkSession, settings: Settings, job: str) -> "Run":
        """Return the job's latest run, creating one if none exists."""
        return cls.latest(spark, settings, job) or cls.new(spark, settings, job)

    def label(self, batch_id: int) -> str:
        """Return the batch label, which sinks use as an idempotency key."""
        return f"{self.name}-batch-{batch_id}"

    def folder(self, *parts: str) -> str:
        """Return a path under the run's checkpoint directory."""
        return self.settings.folder("checkpoints", self.job, self.name, *parts)

    def start(
        self,
        writer: DataStreamWriter,
        query_name: str,
        drain: bool,
        min_trigger_ms: int = 0,
    ) -> StreamingQuery:
        """Start a query in this run. With ``drain``, it processes the available data and then stops.

        Otherwise, the trigger interval is the greater of the configured interval and ``min_trigger_ms``.
        """
        if drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{max(self.settings.trigger_ms, min_trigger_ms)} milliseconds"
            )
        # A query copies the session configuration when it starts.
        with scoped_conf(self.spark, self._query_conf(drain)):
            return writer.queryName(f"{self.job} {query_name} {self.name}").start(
                checkpointLocation=self.folder(query_name)
            )

    def _query_conf(self, drain: bool) -> dict[str, str]:
        # Without a no-data micro-batch, windows closed by the last batch of data would never be emitted.
        conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
            **_STATE_STORE_CONFS[self.settings.state_store],
        }
        if files.is_local(self.spark, self.settings.work_dir):
            conf.update(_LOCAL_CHECKPOINT_CONF)
        num_partitions = self.settings.state_partitions or cores(self.spark)
        if drain and num_partitions > cores(self.spark):
            conf.update(_UNLOAD_STATE_STORES_CONF)
        return conf | {"spark.sql.shuffle.partitions": str(num_partitions)}


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the scan partition size, so large batches use more tasks rather than larger ones.

    File streams read this setting from the caller's session on every batch, so keep the context open until the query ends.
    """
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    session_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    with scoped_conf(
        spark,
        (
            {_MAX_PARTITION_BYTES_KEY: str(_SCAN_BYTES_PER_TASK)}
            if session_bytes > _SCAN_BYTES_PER_TASK
            else {}
        ),
    ):
        yield


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context, so multiple outputs can use it without recomputing it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def coalesce_by_size(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached DataFrame based on its row count, so a small batch needs only one write."""
    return df.coalesce(row_count // _RESULTS_PER_TASK + 1)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running: Sequence[StreamingQuery] = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
