"""A Parquet table with one row per key, updated by batch upserts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattermill.storage import files
from chattermill.storage.commits import CommitLog

_COMPACTION_FACTOR = 8
_FULL_SNAPSHOT_MARKER = "_whole-table"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert commits its own rows, and reads merge the commits by key.

    Every 8th commit also compacts the previous 7 batches, every 64th the previous 63, and so on. After a million
    batches, a read therefore opens fewer than 50 directories, and each row has been rewritten at most six times.

    ``merge`` reduces stored rows to one per key, preserving ``schema``. If ``order_column`` names a column in
    the schema, the table populates it with each row's commit number.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    merge: Callable[[DataFrame], DataFrame]
    order_column: str | None = None

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Merge rows into the table. Idempotent per label, even across compactions."""

        def write_commit(path: str, commit_id: int) -> None:
            new_df = (
                df.withColumn(self.order_column, F.lit(commit_id).cast("bigint"))
                if self.order_column
                else df
            )
            prev_paths = self._folders(
                commit_id - 1, after=commit_id - _count_batches_in_commit(commit_id)
            )
            (
                self.merge(self._scan(prev_paths).unionByName(new_df))
                if prev_paths
                else new_df
            ).write.parquet(path)
            if prev_paths and self._is_whole(prev_paths[-1]):
                files.write_text(self.spark, f"{path}/{_FULL_SNAPSHOT_MARKER}", "")

        self._log.append(write_commit, label)

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later upserts do not affect the result."""
        return self.merge(self._scan(self.folders()))

    def folders(self) -> list[str]:
        """Return the commit paths that a read needs. Parquet files in all other commits are safe to delete."""
        return self._folders(self._log.last())

    def compact(self) -> list[str]:
        """Compact the table into a single full-snapshot commit and return the paths it supersedes."""
        superseded_paths = []

        def write_snapshot(path: str, commit_id: int) -> None:
            superseded_paths[:] = self._folders(commit_id - 1)
            self.merge(self._scan(superseded_paths)).write.parquet(path)
            files.write_text(self.spark, f"{path}/{_FULL_SNAPSHOT_MARKER}", "")

        self._log.append(write_snapshot)
        return superseded_paths

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _folders(self, commit_id: int, after: int = 0) -> list[str]:
        """Return the paths covering the batches from ``commit_id`` back to ``after`` (exclusive) or a full snapshot."""
        paths = []
        while commit_id > after:
            paths.append(self._log.path(commit_id))
            commit_id = (
                0
                if self._is_whole(paths[-1])
                else commit_id - _count_batches_in_commit(commit_id)
            )
        return paths

    def _is_whole(self, path: str) -> bool:
        return files.exists(self.spark, f"{path}/{_FULL_SNAPSHOT_MARKER}")

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, "parquet", self.schema)


def _count_batches_in_commit(commit_id: int) -> int:
    """Return the number of batches that the given commit covers."""
    return (
        1
        if commit_id % _COMPACTION_FACTOR
        else _COMPACTION_FACTOR
        * _count_batches_in_commit(commit_id // _COMPACTION_FACTOR)
    )
