"""Atomic, idempotent directory writes that never overwrite or delete data.

Each write goes to a hidden staging directory that is then renamed, so readers never see partial output.
Like streaming checkpoints, this requires an atomic rename.
"""

import bisect
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chattermill.storage import files

Writer = Callable[[str], None]
"""A callback that writes data to the given path."""

_VERSION_PREFIX = "version-"
_COMMIT_PREFIX = "commit-"
_COMMIT_DIGITS = 12


@dataclass(frozen=True)
class CommitFolder:
    """An append-only directory with one subdirectory per batch."""

    spark: SparkSession
    root: str

    def has(self, label: str) -> bool:
        """Return whether the batch with this label is committed."""
        return files.exists(self.spark, f"{self.root}/{label}")

    def add(self, write_fn: Writer, label: str | None = None) -> None:
        """Commit a batch. Labels that are already committed are skipped, so retries are idempotent."""
        label = label or uuid.uuid4().hex
        if not self.has(label):
            _commit(self.spark, self.root, label, write_fn)

    def read(self, schema: str, file_format: str = "parquet") -> DataFrame:
        """Read a snapshot of all committed batches. Later batches do not affect the result."""
        # Use a glob to list each batch as its own path, since Spark treats any two scans of one directory as identical.
        batch_pattern = f"{files.escape_glob(self.root)}/[^_.]*"
        paths = (
            [batch_pattern] if files.has_glob_match(self.spark, batch_pattern) else []
        )
        return self.spark.read.load(
            paths, file_format, schema, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class CommitLog:
    """Like ``CommitFolder``, but batches are numbered from 1 in commit order, independent of wall-clock time.

    The root directory is never listed, so a long history costs only a few extra lookups.
    """

    spark: SparkSession
    root: str

    def path(self, commit_id: int) -> str:
        """Return the path of a commit."""
        return f"{self.root}/{_COMMIT_PREFIX}{commit_id:0{_COMMIT_DIGITS}d}"

    def pattern_up_to(self, commit_id: int) -> str:
        """Return a compact glob pattern matching all commits up to and including ``commit_id``."""
        digits = f"{commit_id + 1:0{_COMMIT_DIGITS}d}"
        patterns = [
            f"{digits[:i]}[0-{int(digit) - 1}]*"
            for i, digit in enumerate(digits)
            if digit != "0"
        ]
        return (
            f"{files.escape_glob(self.root)}/{_COMMIT_PREFIX}{{{','.join(patterns)}}}"
        )

    def last(self) -> int:
        """Return the latest commit number, or 0 if the log is empty."""

        def is_unused(commit_id: int) -> bool:
            return not files.exists(self.spark, self.path(commit_id))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def has(self, label: str) -> bool:
        """Return whether the batch with this label is committed."""
        attempts = files.list_names(self.spark, f"{self.root}/_labels/{label}")
        return any(
            files.exists(self.spark, f"{self.path(int(commit_id))}/_label-{label}")
            for commit_id in attempts
        )

    def append(
        self, write_fn: Callable[[str, int], None], label: str | None = None
    ) -> None:
        """Commit a batch unless its label is already committed. ``write_fn`` receives a path and the commit number.

        If a concurrent writer claims that number first, the write is retried with the next one.
        """
        label = label or uuid.uuid4().hex

        def write_with_label(path: str) -> None:
            write_fn(path, commit_id)
            files.write_text(self.spark, f"{path}/_label-{label}", "")

        while not self.has(label):
            commit_id = self.last() + 1
            files.make_folder(self.spark, f"{self.root}/_labels/{label}/{commit_id}")
            with suppress(FileExistsError):
                _commit(
                    self.spark,
                    self.root,
                    self.path(commit_id).rpartition("/")[2],
                    write_with_label,
                )


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of versioned full snapshots, where readers use the latest.

    Older versions are retained for in-flight readers until their owner deletes them.
    """

    spark: SparkSession
    root: str

    def paths(self) -> list[str]:
        """Return the version paths, oldest first."""
        return [
            f"{self.root}/{name}"
            for name in files.list_names(self.spark, self.root, _VERSION_PREFIX)
        ]

    def add(self, write_fn: Writer) -> str:
        """Commit a new version and return its path."""
        version = (
            max((int(path.rpartition("-")[2]) for path in self.paths()), default=0) + 1
        )
        return _commit(
            self.spark, self.root, f"{_VERSION_PREFIX}{version:06d}", write_fn
        )


def _commit(spark: SparkSession, root: str, name: str, write_fn: Writer) -> str:
    staging_path = f"{root}/_pending-{uuid.uuid4().hex}"
    write_fn(staging_path)
    files.rename(spark, staging_path, f"{root}/{name}")
    return f"{root}/{name}"
