"""Detect benchmark contamination in documents with SimHash.

Each benchmark item is fingerprinted from its word shingles, weighted by their IDF across items. For each item size,
a window of that size slides over the document one word at a time. A multi-index search finds all candidate items
within the Hamming radius of a window's fingerprint, and each is verified with exact weighted Jaccard similarity.

That similarity is bounded above by the fraction of a window's weight that occurs in items of its size. Windows where
this fraction is below the threshold cannot match, so they are pruned before fingerprinting without changing the result.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.llm.documents import (
    ROW_KEY_DDL,
    keyed_documents,
    keyed_texts,
    row_key,
    text_bytes,
)
from chattermill.llm.kernels.arrays import counts_to_offsets, concat_ranges, run_bounds
from chattermill.llm.kernels.simhash import HammingIndex, compute_fingerprints
from chattermill.llm.kernels.words import (
    PUNCTUATION_TABLE,
    RaggedHashes,
    hash_shingles,
    hash_words,
)
from chattermill.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    iter_batches_with_texts,
)
from chattermill.operators.lookups import build_lookup
from chattermill.storage.scratch import Workspace, materialize, workspace

_WINDOWS_PER_BATCH = 1024
_FILTER_BITS_PER_SHINGLE = 32
_MATCH_TYPE = pa.struct(
    [("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())]
)
_MATCHES_DDL = (
    "matches array<struct<item_id: bigint, first_word: bigint, similarity: double>>"
)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``matches`` for every row of ``docs``.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Each match holds the item ID, the ``first_word`` of
    the most similar window (the earliest on a tie) and their ``similarity``. Case and ASCII punctuation are ignored.
    Items with the same words are deduplicated, keeping the lowest ID. Null text is treated as empty, an item shorter
    than one shingle never matches, and a document shorter than an item is compared as a single window.

    Supported ``settings`` are ``shingle_words`` (3), the similarity ``threshold`` (0.6), the Hamming ``radius`` (23 of
    64 bits, which gives 99% recall at that threshold), and ``shingles_per_pass``. The last limits the broadcast size:
    a larger benchmark is processed in multiple passes, with the same result.
    """
    joined_df = docs.select(row_key()).join(
        _find_matches(docs, benchmark, **settings), "row", "left"
    )
    return joined_df.selectExpr(
        "row.doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the documents that ``contamination_report`` would flag, preserving all columns."""
    return (
        keyed_documents(docs)
        .join(_find_matches(docs, benchmark, **settings), "row", "left_anti")
        .select("doc.*")
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 3,
    threshold: float = 0.6,
    radius: int = 23,
    shingles_per_pass: int = 1 << 21,
) -> DataFrame:
    """Return the ``row`` key and ``matches`` of each contaminated document."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    spark = docs.sparkSession
    with workspace(spark) as scratch:
        shingles_df, num_shingles, max_weight = _build_weighted_shingles(
            scratch, benchmark, shingle_words
        )
        num_passes = max(math.ceil(num_shingles / shingles_per_pass), 1)
        match_dfs = []
        for pass_idx in range(num_passes):
            shard = shingles_df.filter(
                F.pmod(F.xxhash64("item"), F.lit(num_passes)) == pass_idx
            ).toArrow()
            broadcast_index = spark.sparkContext.broadcast(
                _BenchmarkIndex(shard, max_weight, radius, threshold)
            )
            matches_df = map_batches(
                keyed_texts(docs),
                _scan,
                f"{ROW_KEY_DDL}, {_MATCHES_DDL}",
                items=broadcast_index,
                width=shingle_words,
            )
            match_dfs.append(scratch.store(matches_df))
            broadcast_index.destroy()
        exploded_df = functools.reduce(DataFrame.union, match_dfs).select(
            "row", F.explode("matches").alias("match")
        )
        return materialize(
            exploded_df.groupBy("row").agg(
                F.sort_array(F.collect_set("match")).alias("matches")
            )
        )


def _build_weighted_shingles(
    scratch: Workspace, benchmark: DataFrame, width: int
) -> tuple[DataFrame, int, int]:
    """Return all item shingles with integer IDF weights, the shingle count, and the weight for unseen shingles."""
    texts_df = benchmark.select(F.col("item_id").cast("bigint"), text_bytes())
    items_df, metrics = scratch.store_measured(
        map_batches(
            texts_df,
            _shingle_items,
            "item_id bigint, hashes array<bigint>",
            width=width,
        )
        .groupBy("hashes")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.monotonically_increasing_id()),
        items=F.count("*"),
        shingles=F.sum(F.size("hashes")),
    )
    shingles_df = items_df.select(
        "item",
        "item_id",
        F.size("hashes").alias("size"),
        F.explode("hashes").alias("hash"),
    )
    max_weight = 1 + metrics["items"].bit_length()
    weights_df = build_lookup(
        shingles_df,
        ["hash"],
        weight=max_weight + 1 - F.length(F.bin(F.count_distinct("item"))),
    )
    return (
        shingles_df.join(weights_df.hint("shuffle_hash"), "hash"),
        metrics["shingles"] or 0,
        max_weight,
    )


class _BenchmarkIndex:
    """Index over a size-limited shard of the benchmark, with one Hamming index per item size."""

    def __init__(
        self, shingles: pa.Table, max_weight: int, radius: int, threshold: float
    ) -> None:
        self._rarest = max_weight
        self._threshold = threshold
        shingles = shingles.sort_by(
            [("size", "ascending"), ("item", "ascending"), ("hash", "ascending")]
        )
        self._hashes, self._weights, sizes = (
            shingles[name].to_numpy() for name in ("hash", "weight", "size")
        )
        self._starts = run_bounds(shingles["item"].to_numpy())[:-1]
        self._ids = shingles["item_id"].take(self._starts).to_pylist()
        self._totals = np.add.reduceat(self._weights, self._starts)

        self._by_size = {}
        for size in np.unique(sizes).tolist():
            item_indices = np.flatnonzero(sizes[self._starts] == size)
            fingerprints = [
                compute_fingerprints(*self._item(item_idx, size), np.array([0]), size)
                for item_idx in item_indices
            ]
            self._by_size[size] = item_indices, HammingIndex(
                np.concatenate(fingerprints), radius
            )
        self._lightest = np.full(sizes.max(initial=0) + 1, np.inf)
        np.minimum.at(self._lightest, sizes[self._starts], self._totals)

        hash_size_pairs, first_indices = np.unique(
            np.stack([self._hashes, sizes], axis=1), axis=0, return_index=True
        )
        self._use_bounds = run_bounds(hash_size_pairs[:, 0])
        self._use_sizes = hash_size_pairs[:, 1]
        self._known, self._known_weights = (
            hash_size_pairs[self._use_bounds[:-1], 0],
            self._weights[first_indices[self._use_bounds[:-1]]],
        )
        self._filter = np.zeros(
            1 << (_FILTER_BITS_PER_SHINGLE * len(self._known) // 8).bit_length(),
            np.uint8,
        )
        np.bitwise_or.at(
            self._filter,
            self._known >> 3 & len(self._filter) - 1,
            _bit_mask(self._known),
        )

    def _item(self, item_idx: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        item_slice = slice(self._starts[item_idx], self._starts[item_idx] + size)
        return self._hashes[item_slice], self._weights[item_slice]

    def matches(self, shingles: RaggedHashes) -> Iterator[tuple[int, list[tuple]]]:
        """Yield the index of each text that contains benchmark items, with its best match per item."""
        hashes = shingles.values.view(np.int64)
        offsets = counts_to_offsets(shingles.counts)
        positions = np.flatnonzero(
            self._filter[hashes >> 3 & len(self._filter) - 1] & _bit_mask(hashes)
        )
        vocab_ids = np.searchsorted(self._known[:-1], hashes[positions])
        is_known = self._known[vocab_ids] == hashes[positions]
        positions = positions[is_known]
        vocab_ids = vocab_ids[is_known]

        bounds = np.searchsorted(positions, offsets)
        known_weight = np.diff(
            counts_to_offsets(self._known_weights[vocab_ids])[bounds]
        )
        for text_idx in np.flatnonzero(
            known_weight / self._lightest.min() >= self._threshold
        ).tolist():
            hit_slice = slice(bounds[text_idx], bounds[text_idx + 1])
            window_matches = self._windows(
                hashes[offsets[text_idx] : offsets[text_idx + 1]],
                positions[hit_slice] - offsets[text_idx],
                vocab_ids[hit_slice],
            )
            best_matches = {}
            for item_idx, start, similarity in window_matches:
                if (
                    item_idx not in best_matches
                    or similarity > best_matches[item_idx][2]
                ):
                    best_matches[item_idx] = self._ids[item_idx], start, similarity
            if best_matches:
                yield text_idx, list(best_matches.values())

    def _windows(
        self, hashes: np.ndarray, positions: np.ndarray, vocab_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(item_idx, start, similarity)`` for a text's verified windows, given its known shingle positions."""
        weights = np.full(len(hashes), self._rarest)
        weights[positions] = self._known_weights[vocab_ids]
        prefix_sums = counts_to_offsets(weights)
        size_counts = self._use_bounds[vocab_ids + 1] - self._use_bounds[vocab_ids]
        sizes = self._use_sizes[concat_ranges(self._use_bounds[vocab_ids], size_counts)]
        positions = np.repeat(positions, size_counts)
        upper_bounds = (
            np.bincount(sizes, weights[positions], len(self._lightest)) / self._lightest
        )

        for size in np.flatnonzero(upper_bounds >= self._threshold).tolist():
            item_indices, hamming_index = self._by_size[size]
            window_size = min(size, len(hashes))
            hit_positions = positions[sizes == size]
            known_prefix_sums = counts_to_offsets(
                np.bincount(hit_positions, minlength=len(hashes)) * weights
            )
            window_weights = prefix_sums[window_size:] - prefix_sums[:-window_size]
            candidate_starts = np.flatnonzero(
                (known_prefix_sums[window_size:] - known_prefix_sums[:-window_size])
                / window_weights
                >= self._threshold
            )
            for starts in filter(
                len,
                np.split(
                    candidate_starts, run_bounds(candidate_starts // _WINDOWS_PER_BATCH)
                ),
            ):
                batch_slice = slice(starts[0], starts[-1] + window_size)
                fingerprints = compute_fingerprints(
                    hashes[batch_slice],
                    weights[batch_slice],
                    starts - starts[0],
                    window_size,
                )
                window_indices, candidate_indices = hamming_index.within_radius(
                    fingerprints
                )
                for start, item_idx in zip(
                    starts[window_indices].tolist(),
                    item_indices[candidate_indices].tolist(),
                ):
                    intersection = _intersection_weight(
                        np.sort(hashes[start : start + window_size]),
                        *self._item(item_idx, size),
                    )
                    similarity = intersection / (
                        window_weights[start] + self._totals[item_idx] - intersection
                    )
                    if similarity >= self._threshold:
                        yield item_idx, start, similarity


def _bit_mask(hashes: np.ndarray) -> np.ndarray:
    return np.uint8(1) << (hashes.astype(np.uint8) & 7)


def _intersection_weight(
    window_hashes: np.ndarray, item_hashes: np.ndarray, item_weights: np.ndarray
) -> int:
    """Return the total weight of the intersection of two sorted multisets."""
    occurrence_ranks = np.arange(len(item_hashes)) - np.searchsorted(
        item_hashes, item_hashes
    )
    window_counts = np.searchsorted(
        window_hashes, item_hashes, side="right"
    ) - np.searchsorted(window_hashes, item_hashes)
    return item_weights[occurrence_ranks < window_counts].sum()


def _shingle_texts(texts: list[bytes], width: int) -> tuple[RaggedHashes, np.ndarray]:
    """Return the shingle hashes and word count of each text."""
    normalized_texts = [
        text if text.isascii() else text.decode(errors="replace").casefold().encode()
        for text in texts
    ]
    word_hashes, _ = hash_words(normalized_texts, PUNCTUATION_TABLE)
    return hash_shingles(word_hashes, width), word_hashes.counts


def _shingle_items(batches: Batches, width: int) -> Batches:
    for batch, texts in iter_batches_with_texts(batches):
        shingles, word_counts = _shingle_texts(texts, width)
        hashes = to_list_array(shingles.values.view(np.int64), shingles.counts)
        yield pa.record_batch({"item_id": batch["item_id"], "hashes": hashes}).filter(
            word_counts >= width
        )


def _scan(batches: Batches, items: Broadcast, width: int) -> Batches:
    for batch, texts in iter_batches_with_texts(batches):
        if matches_by_row := dict(items.value.matches(_shingle_texts(texts, width)[0])):
            matches = pa.array(list(matches_by_row.values()), pa.list_(_MATCH_TYPE))
            yield pa.record_batch(
                {"row": batch["row"].take(list(matches_by_row)), "matches": matches}
            )
