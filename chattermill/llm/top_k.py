"""Exact maximum inner-product search using tiled matrix multiplication.

Queries are partitioned into blocks and the corpus into shards. Each partition is packed once into a matrix of bounded
size, using the narrowest lossless dtype. Each block-shard pair (a tile) is processed in one task, which multiplies the
two matrices and keeps each query's top k by partial selection. The partial results are then merged by tree
aggregation. No vectors are broadcast or collected, so both inputs can be arbitrarily large.
"""

import io
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chattermill.llm.kernels.arrays import counts_to_row_indices, concat_ranges
from chattermill.llm.tasks import to_list_array, ship_package
from chattermill.session import cores
from chattermill.storage.scratch import materialize

_VALUES_PER_MATRIX = 1 << 22
_MIN_ROWS_PER_RESULT = 16
_MAX_TASKS_PER_CORE = 16
_SCORES_PER_BATCH = 1 << 21
_FLOAT64_EXACT_LIMIT = 2.0**52
_INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    tile_rows: int = 65536,
    fan_in: int = 16,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return up to ``k`` best matches per query by inner product: ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs need an integer ``id`` and an array ``vector``. Ranks start at 1, and ties go to the smaller id. If both
    have integer vectors, scores are exact BIGINTs clamped to that type's range; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are zero-padded.
    Duplicate corpus rows appear once per occurrence. Identical queries are deduplicated, and different queries that
    share an id are ranked separately. ``skip_own_id`` excludes corpus rows with the same id as the query.

    A block or shard has up to about ``tile_rows`` rows, and fewer when the vectors are long or ``k`` is large.
    ``fan_in`` is the number of partial results merged at once. Neither affects the result.
    """
    if k < 1 or tile_rows < 1 or fan_in < 2:
        raise ValueError("k and tile_rows must be at least 1, and fan_in at least 2")
    ship_package(corpus.sparkSession)
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    value_type = "bigint" if is_integral else "double"
    num_cores = cores(corpus.sparkSession)
    queries, num_blocks = _pack_partitions(
        _filter_valid_vectors(queries, value_type).distinct(),
        "block",
        k,
        tile_rows,
        wanted_parts=1,
    )
    corpus, num_shards = _pack_partitions(
        _filter_valid_vectors(corpus, value_type),
        "shard",
        k,
        tile_rows,
        wanted_parts=math.ceil(num_cores / num_blocks),
    )
    # Tiles are CPU-heavy for their size, so set the task count explicitly instead of deriving it from shuffle size.
    num_tasks = min(num_blocks * num_shards, _MAX_TASKS_PER_CORE * num_cores)

    def replicate_to_tiles(
        df: DataFrame, partition_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            partition_col, F.explode(F.expr(f"sequence(0L, {num_replicas - 1}L)"))
        )
        return replicated.repartition(num_tasks, "block", "shard").groupBy(
            "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_own_id)

    # Store each id's bitwise complement so that one descending sort orders by score, then by ascending id.
    schema = f"serial bigint, id bigint, shard bigint, best array<struct<score: {value_type}, complement: bigint>>"
    tiles = replicate_to_tiles(queries, "shard", num_shards).cogroup(
        replicate_to_tiles(corpus, "block", num_blocks)
    )
    candidates = tiles.applyInArrow(search, schema)
    merged_top_k = F.slice(
        F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k
    ).alias("best")
    while num_shards > 1:
        candidates = candidates.groupBy(
            "serial", "id", F.expr(f"shard DIV {fan_in} AS shard")
        ).agg(merged_top_k)
        num_shards = math.ceil(num_shards / fan_in)
    ranked = candidates.select(
        F.col("id").alias("query_id"), F.posexplode(F.sort_array("best", asc=False))
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "~col.complement AS id", "col.score"
    )


def _filter_valid_vectors(df: DataFrame, value_type: str) -> DataFrame:
    vectors = df.select(
        F.col("id").cast("bigint"), F.col("vector").cast(f"array<{value_type}>")
    )
    return vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def _pack_partitions(
    df: DataFrame, partition_col: str, k: int, most_rows: int, wanted_parts: int
) -> tuple[DataFrame, int]:
    """Partition the vectors and return one packed ``content`` row per partition, along with the partition count.

    Rows are distributed evenly regardless of id skew. Vectors are bucketed by the bit length of their dimension, so a
    long vector never widens a matrix of short ones. There are at most 31 buckets.
    """
    materialized = materialize(
        df.selectExpr(
            "*", "monotonically_increasing_id() AS serial", "size(vector) AS width"
        )
    )
    width_bits = F.length(F.bin("width"))
    part_id, num_parts = F.lit(0).cast("bigint"), 0
    for bits, count, width in sorted(
        materialized.groupBy(width_bits).agg(F.count("*"), F.max("width")).collect()
    ):
        target_rows = max(math.ceil(count / wanted_parts), _MIN_ROWS_PER_RESULT * k)
        bucket_parts = math.ceil(
            count
            / min(most_rows, target_rows, math.ceil(_VALUES_PER_MATRIX / max(width, k)))
        )
        part_id = F.when(
            width_bits == bits,
            num_parts + F.pmod(F.xxhash64("serial"), F.lit(bucket_parts)),
        ).otherwise(part_id)
        num_parts += bucket_parts
    num_parts = max(num_parts, 1)

    def pack_group(group: pa.Table) -> pa.Table:
        return group.select([partition_col])[:1].append_column(
            "content", [[_pack(group)]]
        )

    partitioned = materialized.withColumn(partition_col, part_id).repartition(
        num_parts, partition_col
    )
    return (
        partitioned.groupBy(partition_col).applyInArrow(
            pack_group, f"{partition_col} bigint, content binary"
        ),
        num_parts,
    )


def _pack(table: pa.Table) -> bytes:
    """Serialize the ``serial``, ``id`` and ``vector`` columns, sorted by id."""
    table, buffer = table.sort_by("id"), io.BytesIO()
    for array in (
        table["serial"].to_numpy(),
        table["id"].to_numpy(),
        _downcast_lossless(_to_matrix(table["vector"])),
    ):
        np.save(buffer, array)
    return buffer.getvalue()


def _unpack(partition: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    buffer = io.BytesIO(partition["content"][0].as_py())
    return np.load(buffer), np.load(buffer), np.load(buffer)


def _downcast_lossless(matrix: np.ndarray) -> np.ndarray:
    dtypes = (
        (np.float16, np.float32)
        if matrix.dtype.kind == "f"
        else (np.int8, np.int16, np.int32)
    )
    with np.errstate(over="ignore"):
        return next(
            (
                downcast
                for downcast in map(matrix.astype, dtypes)
                if np.array_equal(downcast, matrix)
            ),
            matrix,
        )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        return pa.table({})
    (serials, query_ids, queries), (_, ids, vectors) = _unpack(block), _unpack(shard)
    common_dim = min(queries.shape[1], vectors.shape[1])
    results = []
    for row_slice, scores in _iter_inner_products(
        queries[:, :common_dim], vectors[:, :common_dim]
    ):
        is_eligible = (
            query_ids[row_slice, None] != ids
            if skip_own_id
            else np.ones(scores.shape, bool)
        )
        row, column = _top_k_indices(scores, is_eligible, k)
        matches = pa.StructArray.from_arrays(
            [scores[row, column], ~ids[column]], ["score", "complement"]
        )
        results.append(to_list_array(matches, np.bincount(row, minlength=len(scores))))
    shard_ids = np.full(len(serials), shard["shard"][0].as_py())
    return pa.table(
        {
            "serial": serials,
            "id": query_ids,
            "shard": shard_ids,
            "best": pa.concat_arrays(results),
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[counts_to_row_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _iter_inner_products(
    queries: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and score matrix for each batch of queries.

    Integer vectors are also multiplied as doubles; only scores that could lose precision are recomputed exactly.
    """
    right = vectors.astype(np.float64, copy=False)
    right_norms = np.linalg.norm(right, axis=1)
    batch_size = max(_SCORES_PER_BATCH // len(vectors), 1)
    for start in range(0, len(queries), batch_size):
        row_slice = slice(start, start + batch_size)
        left = queries[row_slice].astype(np.float64, copy=False)
        scores = left @ right.T
        if queries.dtype.kind != "f":
            scores = scores.clip(
                -_FLOAT64_EXACT_LIMIT, _FLOAT64_EXACT_LIMIT, out=scores
            ).astype(np.int64)
            left_norms = np.linalg.norm(left, axis=1)
            for row in np.flatnonzero(
                left_norms * right_norms.max() >= _FLOAT64_EXACT_LIMIT
            ):
                for column in np.flatnonzero(
                    left_norms[row] * right_norms >= _FLOAT64_EXACT_LIMIT
                ):
                    exact_score = sum(
                        map(
                            operator.mul,
                            queries[start + row].tolist(),
                            vectors[column].tolist(),
                        )
                    )
                    scores[row, column] = min(
                        max(exact_score, _INT64_INFO.min), _INT64_INFO.max
                    )
        yield row_slice, scores


def _top_k_indices(
    scores: np.ndarray, is_eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top k eligible scores, ordered by row. Ties go to the lowest column index."""
    if scores.shape[1] <= k:
        return np.nonzero(is_eligible)
    masked_scores = np.where(is_eligible, scores, scores.min(initial=0))
    masked_scores.partition(-k, axis=1)
    cutoffs = masked_scores[:, -k]
    row, column = np.nonzero(is_eligible & (scores >= cutoffs[:, None]))
    is_at_cutoff = scores[row, column] == cutoffs[row]
    order = np.argsort(2 * row + is_at_cutoff, kind="stable")
    selected = order[concat_ranges(0, np.bincount(row, minlength=len(scores))) < k]
    return row[selected], column[selected]
