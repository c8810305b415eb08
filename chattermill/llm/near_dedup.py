"""Near-duplicate detection with HyperMinHash.

Documents with identical word shingle sets collapse into one node. Nodes whose sketches match in a band share an LSH
bucket. Pairs in a bucket are filtered by estimated similarity, and the candidates are verified on their full sets.

Buckets are neither capped nor expanded into all pairs. The first pass compares each member with its bucket's leader
(the minimum node id). In large buckets, a second pass compares each unmerged member with its best match in a slice of
the bucket. Both passes are linear and merge large clusters of near-duplicates. The final pass handles buckets that
still span multiple components, comparing all unconnected members in tiles of bounded size.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.llm.documents import (
    ROW_KEY_DDL,
    keyed_documents,
    keyed_texts,
    deduplicate_by_row_key,
)
from chattermill.llm.kernels import hyperminhash
from chattermill.llm.kernels.arrays import run_bounds
from chattermill.llm.kernels.words import build_shingle_sets
from chattermill.llm.tasks import (
    Batches,
    to_list_array,
    binary_as_rows,
    map_batches,
    rows_as_binary,
    rebatch_by_key,
    iter_batches_with_texts,
)
from chattermill.operators.graphs import connected_components
from chattermill.operators.lookups import build_lookup
from chattermill.storage.scratch import Workspace, materialize, workspace

_TILE_SIDE = 512
_PROBES_PER_BATCH = 32
_SHINGLES_PER_BLOCK = 200_000
_LINKS_PER_TASK = 500_000


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents into connected components, with edges where Jaccard similarity is at least ``threshold``.

    Texts are split on ASCII whitespace and A to Z are lowercased. A text with fewer than ``shingle_words`` words
    has one shingle; a null or blank text has none and matches nothing. Every edge is verified on the full sets of
    64-bit shingle hashes. The false negative rate for a pair exactly at the threshold is about 1 in 100,000.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the group) and
    ``kept`` (whether the two ids are equal). Duplicate rows get the same result. A null id is used as the component
    id only if the group has no other.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, threshold)
    is_canonical = F.col("row.doc_id").eqNullSafe(F.col("keeper.doc_id"))
    return groups.select(
        "row.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one document per ``find_near_duplicates`` group, even if ids or entire rows are duplicated."""
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, threshold)
        .filter("row = keeper")
        .select("row")
    )
    canonical_docs = keyed_documents(docs).join(
        build_lookup(canonical_keys, ["row"], copies=F.count("*")), "row"
    )
    unique_docs = canonical_docs.filter("copies = 1")
    duplicate_docs = canonical_docs.filter("copies > 1")
    return unique_docs.unionByName(
        deduplicate_by_row_key(duplicate_docs, F.col("doc").cast("string"))
    ).select("doc.*")


def _assign_duplicate_groups(
    docs: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return ``row``, ``n_shingles`` and ``keeper`` (the group's canonical row key) for each document."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = keyed_texts(docs)
    with workspace(docs.sparkSession) as work:
        schema = f"{ROW_KEY_DDL}, n_shingles bigint, digest binary, registers binary"
        sketches = work.store(
            map_batches(texts, _compute_sketches, schema, width=width)
        )
        sort_key = F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row")
        nodes = work.store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min(sort_key).alias("least"),
                F.any_value("registers").alias("registers"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = _find_components(work, nodes, texts, width, threshold)
        members = work.store(
            _with_component(nodes.select("node", "digest", "least"), components)
        )
        with_canonical = members.join(
            build_lookup(members, ["component"], keeper=F.min("least")), "component"
        )
        return materialize(
            sketches.join(
                with_canonical.select("digest", "keeper"), "digest", "left"
            ).select(
                "row", "n_shingles", F.coalesce("keeper.row", "row").alias("keeper")
            )
        )


def _find_components(
    work: Workspace, nodes: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to one with a smaller id."""
    band_width = hyperminhash.choose_band_width(threshold)
    bands = map_batches(
        nodes.select("node", "registers"),
        _emit_band_keys,
        "node bigint, bucket bigint",
        width=band_width,
    )
    shared_buckets = build_lookup(
        bands, ["bucket"], leader=F.min("node"), size=F.count("*")
    ).filter("size > 1")
    memberships = work.store(
        bands.join(shared_buckets.drop("size").hint("shuffle_hash"), "bucket")
    )
    pool = work.store(_build_candidate_pool(nodes, memberships, texts))
    followers = memberships.filter("node != leader")

    singletons = pool.withColumn("component", F.col("node"))
    candidates = work.store(_find_leader_candidates(followers, pool, threshold))
    components = _edges_to_components(
        work, _verify_candidates(candidates, singletons, width, threshold)
    )
    for exhaustive in (False, True):
        tiles = _assign_tiles(
            _with_component(followers.drop("leader"), components), exhaustive
        )
        tiles, metrics = work.store_measured(tiles, size=F.count("*"))
        if metrics["size"]:
            candidates = work.store(
                _find_tile_candidates(tiles, pool, threshold, exhaustive)
            )
            edges = _verify_candidates(
                candidates, _with_component(pool, components), width, threshold
            )
            components = _edges_to_components(work, edges.union(components))
    return components


def _edges_to_components(work: Workspace, edges: DataFrame) -> DataFrame:
    """Compute connected components, first contracting bounded partitions to star graphs to avoid most joins."""
    stored_edges, metrics = work.store_measured(edges, size=F.count("*"))
    partitioned_edges = stored_edges.repartition(
        max(math.ceil(metrics["size"] / _LINKS_PER_TASK), 1)
    )
    return connected_components(
        map_batches(partitioned_edges, _contract_to_stars, "a bigint, b bigint")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _build_candidate_pool(
    nodes: DataFrame, memberships: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket, with their texts and their build-side verification ``block``.

    Nodes with the same minimum leader tend to have the same candidates, so they are co-located in the same blocks.
    Each text is then shuffled once per block containing its candidates rather than once per candidate.
    """
    min_leaders = memberships.groupBy("node").agg(F.min("leader").alias("home"))
    with_leader = nodes.select("node", "least.row", "n_shingles", "registers").join(
        min_leaders, "node"
    )
    block_counts = build_lookup(
        with_leader, ["home"], blocks=F.ceil(F.sum("n_shingles") / _SHINGLES_PER_BLOCK)
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias(
        "block"
    )
    with_block = with_leader.join(block_counts, "home").select(
        "row", "node", block, "n_shingles", "registers"
    )
    return with_block.join(deduplicate_by_row_key(texts, F.col("row")), "row").drop(
        "row"
    )


def _find_leader_candidates(
    followers: DataFrame, pool: DataFrame, threshold: float
) -> DataFrame:
    """Return each leader (``node``) with the candidate matches from its buckets (``hosts``), per ``block``."""
    sketches = pool.drop("text")
    leaders = sketches.selectExpr(
        "node AS leader",
        "n_shingles AS leader_shingles",
        "registers AS leader_registers",
    )
    pairs = (
        followers.select("node", "leader")
        .distinct()
        .join(sketches, "node")
        .join(leaders, "leader")
    )
    candidates = map_batches(
        pairs,
        _estimate_pairs,
        "block bigint, leader bigint, node bigint",
        threshold=threshold,
    )
    return candidates.groupBy("block", F.col("leader").alias("node")).agg(
        F.collect_list("node").alias("hosts")
    )


def _assign_tiles(members: DataFrame, exhaustive: bool) -> DataFrame:
    """Assign the members of buckets that span multiple components to comparison tiles.

    A bucket's largest component (``core``) and its remaining members are split into ``core_slices`` and
    ``stray_slices`` slices respectively. Core slices are never compared with each other. If ``exhaustive``, each
    non-core slice is compared with every slice. Otherwise it is compared with itself and one core slice, and buckets
    with only those two slices are deferred to the exhaustive pass.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    tiling_plans = build_lookup(
        component_sizes,
        ["bucket"],
        core=F.max(F.struct("count", "component"))["component"],
        stray_slices=F.ceil((F.sum("count") - F.max("count")) / _TILE_SIDE),
        core_slices=F.ceil(F.max("count") / _TILE_SIDE),
    ).filter(f"stray_slices > 0 AND ({exhaustive} OR stray_slices + core_slices > 2)")
    if exhaustive:
        core_pairs_sql = "sequence(0, stray_slices - 1)"
        non_core_pairs_sql = "sequence(0, stray_slices + core_slices - 1)"
    else:
        core_pairs_sql = "if(own < 2 * stray_slices, sequence(own - stray_slices, stray_slices - 1, core_slices), NULL)"
        non_core_pairs_sql = "array(own, stray_slices + own % core_slices)"
    slice_sql = "if(component = core, stray_slices + pmod(hash(node), core_slices), pmod(hash(node), stray_slices))"
    slice_pairs = (
        members.join(tiling_plans, "bucket")
        .withColumn("own", F.expr(slice_sql))
        .withColumn(
            "other",
            F.explode(
                F.expr(f"if(component = core, {core_pairs_sql}, {non_core_pairs_sql})")
            ),
        )
    )
    tile_sql = "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    return slice_pairs.selectExpr(
        tile_sql, "node", "component", "own <= other AS probes", "own >= other AS hosts"
    )


def _find_tile_candidates(
    tiles: DataFrame, pool: DataFrame, threshold: float, exhaustive: bool
) -> DataFrame:
    """Return each non-core ``node`` with its candidate matches from other components (``hosts``), per ``block``."""
    partitioned = (
        tiles.join(pool.drop("text"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "block")
    )
    schema = "block bigint, node bigint, hosts array<bigint>"
    candidates = map_batches(
        partitioned, _estimate_tiles, schema, threshold=threshold, exhaustive=exhaustive
    )
    return candidates.groupBy("block", "node").agg(
        F.array_distinct(F.flatten(F.collect_list("hosts"))).alias("hosts")
    )


def _verify_candidates(
    candidates: DataFrame, pool: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Verify candidates by exact Jaccard, returning enough component edges (``a``, ``b``) to connect all matches."""
    build_side = pool.select("block", "node", "component", "text").join(
        candidates, "block", "left_semi"
    )
    probe_side = candidates.join(pool.select("node", "component", "text"), "node")
    combined = probe_side.unionByName(build_side, allowMissingColumns=True)
    partitioned = combined.repartition("block").sortWithinPartitions(
        "block", F.col("hosts").isNotNull()
    )
    return map_batches(
        partitioned,
        _verify_blocks,
        "a bigint, b bigint",
        width=width,
        threshold=threshold,
    )


def _compute_sketches(batches: Batches, width: int) -> Batches:
    for batch, texts in iter_batches_with_texts(batches):
        shingle_sets = build_shingle_sets(texts, width)
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_shingles": shingle_sets.counts,
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets.by_text()
                ],
                "registers": rows_as_binary(hyperminhash.sketch(shingle_sets)),
            }
        )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return binary_as_rows(column, np.uint16, hyperminhash.BUCKETS)


def _emit_band_keys(batches: Batches, width: int) -> Batches:
    for batch in batches:
        keys = hyperminhash.band_keys(_decode_registers(batch["registers"]), width)
        yield pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                "bucket": keys.ravel(),
            }
        )


def _estimate_pairs(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        sketches = _decode_registers(batch["registers"]), _decode_registers(
            batch["leader_registers"]
        )
        sizes = batch["n_shingles"].to_numpy(), batch["leader_shingles"].to_numpy()
        yield batch.select(["block", "leader", "node"]).filter(
            hyperminhash.may_reach_threshold(*sketches, *sizes, threshold)
        )


def _estimate_tiles(batches: Batches, threshold: float, exhaustive: bool) -> Batches:
    for batch, tile_bounds in rebatch_by_key(batches, "tile"):
        nodes = batch["node"].to_numpy()
        blocks = batch["block"].to_numpy()
        pairs = list(_iter_candidate_pairs(batch, tile_bounds, threshold, exhaustive))
        if pairs:
            probe_idx, build_idx = np.concatenate(pairs, axis=1)
            list_offsets = np.union1d(
                run_bounds(probe_idx), run_bounds(blocks[build_idx])
            )
            starts = list_offsets[:-1]
            build_nodes = to_list_array(nodes[build_idx], np.diff(list_offsets))
            yield pa.record_batch(
                {
                    "block": blocks[build_idx[starts]],
                    "node": nodes[probe_idx[starts]],
                    "hosts": build_nodes,
                }
            )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, tile_bounds: np.ndarray, threshold: float, exhaustive: bool
) -> Iterator[np.ndarray]:
    """Yield probe-side and build-side row indices of candidate pairs in the same tile but different components.

    Unless ``exhaustive``, each probe is paired only with the build-side row that has the most matching registers.
    """
    registers = _decode_registers(batch["registers"])
    sizes, components, is_probe, is_build = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("n_shingles", "component", "probes", "hosts")
    )
    # The fraction of a probe's non-empty registers that match is a cheap upper bound on the similarity estimate.
    min_matches = hyperminhash.min_candidate_estimate(
        threshold, sizes
    ) * np.count_nonzero(registers, axis=1)
    probe_registers = np.where(registers == 0, np.uint16(1), registers)
    for start, end in pairwise(tile_bounds.tolist()):
        probe_rows = start + np.flatnonzero(is_probe[start:end])
        build_rows = start + np.flatnonzero(is_build[start:end])
        for offset in range(0, len(probe_rows), _PROBES_PER_BATCH):
            probes = probe_rows[offset : offset + _PROBES_PER_BATCH, None]
            matches = np.bitwise_count(
                (probe_registers[probes] == registers[build_rows]).view(np.uint64)
            ).sum(axis=2)
            compare = np.less if exhaustive and is_build[probes[0, 0]] else np.not_equal
            is_eligible = (matches >= min_matches[probes]) & compare(
                components[probes], components[build_rows]
            )
            if is_eligible.any():
                if not exhaustive:
                    is_eligible &= np.arange(len(build_rows)) == np.argmax(
                        matches * is_eligible, axis=1, keepdims=True
                    )
                row, column = np.nonzero(is_eligible)
                probe_idx = probes[row, 0]
                build_idx = build_rows[column]
                is_candidate = hyperminhash.may_reach_threshold(
                    registers[probe_idx],
                    registers[build_idx],
                    sizes[probe_idx],
                    sizes[build_idx],
                    threshold,
                )
                yield np.stack([probe_idx[is_candidate], build_idx[is_candidate]])


def _verify_blocks(batches: Batches, width: int, threshold: float) -> Batches:
    """Buffer each block's build side and stream its probe side against it, skipping already connected pairs."""
    current_block, build_table, parents = None, {}, {}
    for batch, texts in iter_batches_with_texts(batches):
        edges = []
        rows = zip(
            *(batch[name].to_pylist() for name in ("block", "node", "component")),
            batch["hosts"],
        )
        for (block, node, component, build_nodes), shingles in zip(
            rows, build_shingle_sets(texts, width).by_text()
        ):
            if block != current_block:
                current_block = block
                build_table = {}
                parents = {}
            if not build_nodes.is_valid:
                build_table[node] = component, shingles
                continue
            for other_component, other_shingles in map(
                build_table.get, build_nodes.values.to_numpy().tolist()
            ):
                root_a = _find_root(parents, component)
                root_b = _find_root(parents, other_component)
                if root_a != root_b and _jaccard(shingles, other_shingles) >= threshold:
                    parents[max(root_a, root_b)] = min(root_a, root_b)
                    edges.append((root_a, root_b))
        yield _to_edge_batch(edges)


def _contract_to_stars(batches: Batches) -> Batches:
    parents = {}
    for batch in batches:
        for a, b in zip(*batch.to_pydict().values()):
            root_a = _find_root(parents, a)
            root_b = _find_root(parents, b)
            if root_a != root_b:
                parents[max(root_a, root_b)] = min(root_a, root_b)
    yield _to_edge_batch([(node, _find_root(parents, node)) for node in parents])


def _to_edge_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(list(np.array(pairs, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = node = parents.get(parents[node], parents[node])
    return node


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    combined = np.concatenate([left, right])
    combined.sort()
    intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
    return intersection_size / (len(combined) - intersection_size)
