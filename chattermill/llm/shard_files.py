"""Read-only indexes written by Spark tasks as one file per shard and memory-mapped by other tasks.

An index is never collected to the driver and uses no heap memory: Python workers on the same host share its pages.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.llm.kernels.arrays import run_bounds
from chattermill.storage import files, scratch


@dataclass(frozen=True)
class ShardFiles:
    """An index's shard files. ``paths`` holds paths on a shared mount or names of files distributed by ``addFile``."""

    paths: tuple[str, ...] = ()

    @classmethod
    def write(cls, shards: DataFrame, max_copied_bytes: int) -> "ShardFiles":
        """Write each row's binary ``content`` to its own file. The first eight bytes must hold the shard id.

        If the total size is at most ``max_copied_bytes``, the files are copied to every executor's disk, including
        executors added later. Otherwise they are memory-mapped in place, so the shared directory must be mounted.
        """
        spark = shards.sparkSession
        folder = f"{scratch.create_session_folder(spark, 'index')}/shards"
        # The text writer preserves each row's bytes, works on any file system and uses Spark's commit protocol.
        shards.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(folder, "none")

        # Skip empty files: Spark's first task writes a file even if it has no rows.
        names = [
            name
            for name in files.list_names(spark, folder)
            if files.size_of(spark, f"{folder}/{name}")
        ]
        if files.size_of(spark, folder) <= max_copied_bytes:
            for name in names:
                spark.sparkContext.addFile(f"{folder}/{name}")
            return cls(tuple(names))
        if not files.is_local(spark, folder):
            raise ValueError(
                "the index is too large to copy: raise max_copied_bytes, or use a mounted shared folder"
            )
        mounted_path = files.get_fs_and_path(spark, folder)[1].toUri().getPath()
        return cls(tuple(f"{mounted_path}/{name}" for name in names))

    def visits(self, shard_ids: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """Group probes by shard id and yield each shard's local path and probe indices, skipping missing shards."""
        local_paths = _resolve_local_paths(self.paths)
        order = np.argsort(shard_ids, kind="stable")
        for start, end in pairwise(run_bounds(shard_ids[order]).tolist()):
            if path := local_paths.get(int(shard_ids[order[start]])):
                yield path, order[start:end]


@functools.lru_cache(maxsize=8)
def _resolve_local_paths(paths: tuple[str, ...]) -> dict[int, str]:
    return {
        np.fromfile(path, "<i8", count=1).item(): path
        for path in map(SparkFiles.get, paths)
    }
