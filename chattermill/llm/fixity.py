"""Fixity audits of WARC collection replicas using Merkle trees.

Each record is hashed, and the hashes are aggregated in order by narrow offset range, wide offset range, file and
file bucket (``shelf``), up to a single root. Range boundaries are fixed offsets, so independently built trees are
comparable. Matching roots mean identical replicas. Otherwise the audit traverses only the mismatched branches.
"""

import functools
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattermill.llm import warc
from chattermill.llm.tasks import Batches, map_batches
from chattermill.operators.lookups import build_lookup
from chattermill.session import cores
from chattermill.storage import files
from chattermill.storage.scratch import (
    Workspace,
    materialize,
    create_session_folder,
    workspace,
)

# A node at depth d is keyed by the first d columns. Leaves (the records) are keyed by all five.
_MERKLE_PATH_COLUMNS = ("shelf", "file", "wide_range", "narrow_range", "offset")
_NUM_FILE_BUCKETS = 4096
_WIDE_RANGE_BYTES = 1 << 23
_NARROW_RANGE_BYTES = 1 << 16
_TASKS_PER_CORE = 4
_ROWS_PER_BATCH = 4096
_SEGMENT_SCHEMA = (
    "file string, split bigint, offset bigint, length bigint, digest binary, sound boolean, "
    "record_id string, url string"
)
_SEGMENT_ARROW_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.binary(),
    pa.bool_(),
    pa.string(),
    pa.string(),
)


@dataclass(frozen=True)
class MerkleTree:
    """The persisted Merkle tree of one replica. An older tree can be audited as a snapshot of that replica."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        replica_path: str,
        folder: str | None = None,
        split_bytes: int = 128 << 20,
    ) -> "MerkleTree":
        """Build a tree from all ``.warc`` and ``.warc.gz`` files under ``replica_path``.

        The tree is written to a new ``folder``, or a temporary one by default. Large files are read in parallel in
        splits of ``split_bytes``, each starting from its first valid record.
        """
        tree = cls(spark, folder or create_session_folder(spark, "merkle"))
        with workspace(spark) as scratch:
            leaves_df = _read_segments(
                scratch, _plan_splits(spark, replica_path, split_bytes)
            ).selectExpr(
                "*",
                f"pmod(xxhash64(file), {_NUM_FILE_BUCKETS}) AS shelf",
                f"offset DIV {_WIDE_RANGE_BYTES} AS wide_range",
                f"offset DIV {_NARROW_RANGE_BYTES} AS narrow_range",
            )
            leaves_df.write.parquet(tree._path(len(_MERKLE_PATH_COLUMNS)))
        for depth in reversed(range(len(_MERKLE_PATH_COLUMNS))):
            children_json = F.to_json(
                F.sort_array(
                    F.collect_list(F.struct(_MERKLE_PATH_COLUMNS[depth], "digest"))
                )
            )
            nodes_df = (
                tree.level(depth + 1)
                .groupBy(*_MERKLE_PATH_COLUMNS[:depth])
                .agg(F.unhex(F.sha2(children_json, 256)).alias("digest"))
            )
            nodes_df.write.parquet(tree._path(depth))
        return tree

    def root(self) -> str:
        """Return the replica's root hash as a hex string."""
        return self.level(0).first().digest.hex()

    def level(self, depth: int) -> DataFrame:
        """Read the nodes at the given depth, each with its ``digest``."""
        return self.spark.read.parquet(self._path(depth))

    def _path(self, depth: int) -> str:
        return f"{self.folder}/depth-{depth}"


def audit(trees: Mapping[str, MerkleTree]) -> DataFrame:
    """Compare two or more named replicas and return one row per replica for each mismatched ``file`` and ``offset``.

    Each row has the ``replica``, the ``length``, ``record_id`` and ``url`` of its record, and a ``finding``:

    - ``absent``: no record starts at the offset, e.g. in a missing, empty or truncated file, or a corrupt region;
    - ``corrupt``: the bytes fail framing, checksum or block digest validation;
    - ``moved``: a valid record that another replica stores at a different offset in the file;
    - ``outvoted``: a valid record, but more replicas agree on a different one;
    - ``disputed``: a valid record, but an equal number of replicas have a different one;
    - ``good``: the valid record with the most votes, which can be used to repair the other replicas.

    Identical replicas, including empty ones, produce no rows. Corruption shared by all replicas is not reported.
    """
    if len(trees) < 2:
        raise ValueError("an audit needs at least two replicas")
    with workspace(next(iter(trees.values())).spark) as scratch:
        nodes_df = _union_tree_level(trees, 1)
        if len({tree.root() for tree in trees.values()}) == 1:
            return materialize(
                _build_findings(
                    _union_tree_level(trees, len(_MERKLE_PATH_COLUMNS)).limit(0),
                    list(trees),
                )
            )
        for depth in range(1, len(_MERKLE_PATH_COLUMNS)):
            mismatched_df = scratch.store(
                _find_mismatched_nodes(nodes_df, depth, len(trees))
            )
            nodes_df = _union_tree_level(trees, depth + 1).join(
                mismatched_df, list(_MERKLE_PATH_COLUMNS[:depth]), "left_semi"
            )
        records_df = scratch.store(
            nodes_df.join(
                _find_mismatched_nodes(nodes_df, len(_MERKLE_PATH_COLUMNS), len(trees)),
                list(_MERKLE_PATH_COLUMNS),
                "left_semi",
            )
        )
        return materialize(_build_findings(records_df, list(trees)))


def _plan_splits(spark: SparkSession, replica_path: str, split_bytes: int) -> DataFrame:
    """Return one row per split: the root-relative ``file``, its ``uri`` and the byte range ``split`` to ``stop``."""
    fs, path = files.get_fs_and_path(spark, replica_path)
    root = fs.makeQualified(path).toString().rstrip("/")
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    splits_df = reader.load(files.escape_glob(root), "binaryFile").selectExpr(
        f"substr(path, {len(root) + 2}) AS file",
        "_metadata.file_path AS uri",
        f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes}L)) AS split",
    )
    return splits_df.withColumn("stop", F.col("split") + split_bytes).repartition(
        _TASKS_PER_CORE * cores(spark)
    )


def _read_segments(scratch: Workspace, splits_df: DataFrame) -> DataFrame:
    """Read and hash the segments of all files.

    A split that starts mid-record may pick up a nested record, e.g. from an archived WARC file. These false matches
    start within the byte range covered by an earlier split and are filtered out.
    """
    segments_df = scratch.store(map_batches(splits_df, _hash_records, _SEGMENT_SCHEMA))
    split_ends_df = segments_df.groupBy("file", "split").agg(
        F.max(F.col("offset") + F.col("length")).alias("reach")
    )
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_df = split_ends_df.select(
        "file", "split", F.max("reach").over(preceding_splits).alias("covered")
    )
    return (
        segments_df.join(covered_df, ["file", "split"])
        .filter("offset >= coalesce(covered, 0)")
        .drop("split", "covered")
    )


def _union_tree_level(trees: Mapping[str, MerkleTree], depth: int) -> DataFrame:
    level_dfs = [
        tree.level(depth).withColumn("replica", F.lit(name))
        for name, tree in trees.items()
    ]
    return functools.reduce(DataFrame.unionByName, level_dfs)


def _find_mismatched_nodes(
    nodes_df: DataFrame, depth: int, num_replicas: int
) -> DataFrame:
    digests_df = nodes_df.groupBy(*_MERKLE_PATH_COLUMNS[:depth]).agg(
        F.count("*").alias("held"), F.collect_set("digest").alias("digests")
    )
    return digests_df.filter(f"held < {num_replicas} OR size(digests) > 1").select(
        *_MERKLE_PATH_COLUMNS[:depth]
    )


def _build_findings(records_df: DataFrame, replica_names: list[str]) -> DataFrame:
    has_moved = (F.min("offset") < F.max("offset")) & (
        F.min("replica") < F.max("replica")
    )
    flagged_df = records_df.join(
        build_lookup(records_df, ["file", "digest"], moved=has_moved),
        ["file", "digest"],
    )
    replica_entry = F.struct(
        "replica", F.struct("digest", "sound", "moved", "length", "record_id", "url")
    )
    finding_sql = """CASE
        WHEN own IS NULL THEN 'absent' WHEN NOT own.sound THEN 'corrupt' WHEN own.moved THEN 'moved'
        WHEN votes < rival_votes THEN 'outvoted' WHEN votes = rival_votes THEN 'disputed' ELSE 'good' END"""
    valid_digests = F.collect_list(F.when(F.col("sound"), F.col("digest")))
    count_votes_sql = "size(filter(ballots, ballot -> ballot = {}))".format
    max_other_votes_sql = f"array_max(transform(array_remove(ballots, own.digest), rival -> {count_votes_sql('rival')}))"
    return (
        flagged_df.groupBy("file", "offset")
        .agg(
            F.map_from_entries(F.collect_list(replica_entry)).alias("copies"),
            valid_digests.alias("ballots"),
        )
        .withColumn("replica", F.explode(F.lit(replica_names)))
        .withColumn("own", F.try_element_at("copies", "replica"))
        .withColumns(
            {
                "votes": F.expr(count_votes_sql("own.digest")),
                "rival_votes": F.expr(max_other_votes_sql),
            }
        )
        .selectExpr(
            "file",
            "offset",
            "replica",
            f"{finding_sql} AS finding",
            "own.length",
            "own.record_id",
            "own.url",
        )
    )


def _hash_records(batches: Batches) -> Batches:
    for split_row in (row for batch in batches for row in batch.to_pylist()):
        with warc.open_file(split_row["uri"]) as file:
            file_name, split_start = split_row["file"], split_row["split"]
            segments = warc.scan_segments(
                file, file_name.endswith(".gz"), split_start, split_row["stop"]
            )
            while rows := [
                (file_name, split_start, *segment)
                for segment in islice(segments, _ROWS_PER_BATCH)
            ]:
                columns = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(zip(*rows), _SEGMENT_ARROW_TYPES)
                ]
                yield pa.record_batch(columns, ["file", "split", *warc.Segment._fields])
