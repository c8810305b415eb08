"""Working space in the folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they outlive any executor.
"""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chattermill.functions.columns import alias_columns
from chattermill.session import is_single_node, scoped_conf
from chattermill.storage import files

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str | None:
    """Return the shared checkpoint directory, which is optional only for single-node sessions."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_single_node(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return None


@functools.cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="chattermill-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path. It is not cleaned up, since a returned DataFrame may still read from it."""
    return f"{get_shared_root(spark) or _get_local_root()}/scratch/{purpose}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    path = new_folder(spark, purpose)
    files.make_folder(spark, path)
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    path = new_folder(spark, purpose)
    files.make_folder(spark, path)
    try:
        yield path
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table, retained until the application exits, and return a DataFrame that reads it.

    This truncates the lineage, enables column pruning in later passes, and gives the planner accurate size
    statistics, so that Spark broadcasts the table if it is under the threshold and shuffles it otherwise.
    """
    return _stored(rows, f"{create_session_folder(rows.sparkSession, 'table')}/rows")


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


@dataclass(frozen=True)
class Workspace:
    """Storage for a job's intermediate tables, which are deleted when the job completes."""

    folder: str

    def store(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but scoped to the lifetime of the workspace."""
        return _stored(rows, f"{self.folder}/{uuid.uuid4().hex}")

    def store_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``store``, but also compute aggregate metrics over all rows in the same pass."""
        observation = Observation()
        return (
            self.store(rows.observe(observation, *alias_columns(metrics))),
            observation.get,
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Use ``materialize`` for results that must outlive it."""
    with temporary_folder(spark, "work") as path:
        yield Workspace(path)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    with scoped_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
