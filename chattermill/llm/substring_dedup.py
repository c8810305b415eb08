"""Deduplicate long substrings using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so the suffixes are partitioned first. Texts are split
into overlapping segments such that identical windows get the same key, and segments with the same key are shuffled to
one block of bounded size. Each block's suffixes are sorted bucket by bucket with a difference cover. A window is a
duplicate if it equals an adjacent window in sorted order. Keys only determine where bytes are compared.

Segments whose key occurs once contain no duplicates and are not shuffled. Identical segments are merged before the
shuffle. A skewed key with too many distinct segments is salted across several blocks. Each of those blocks forwards
its distinct windows once to the next pass, which segments them again with longer keys.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.llm.documents import keyed_texts
from chattermill.llm.kernels.arrays import (
    counts_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from chattermill.llm.kernels.minimizers import iter_segments
from chattermill.llm.kernels.suffix_sort import MIN_DEPTH, SuffixSorter, is_tied
from chattermill.llm.tasks import (
    Batches,
    map_batches,
    rebatch_by_key,
    iter_batches_with_texts,
)
from chattermill.operators.lookups import build_lookup
from chattermill.storage.scratch import Workspace, materialize, workspace

_SUFFIXES_PER_BUCKET = 1 << 16

# Runs within a text are disjoint, so byte ranges sorted by start are also sorted by end.
_MERGED_SPANS_SQL = """
    zip_with(
        filter(covered, (range, i) -> i = 0 OR range.start > covered[i - 1].end),
        filter(covered, (range, i) -> i = size(covered) - 1 OR range.end < covered[i + 1].start),
        (head, tail) -> struct(head.start AS start, tail.end AS end))
"""
_REMAINING_TEXT_SQL = """
    CAST(array_join(
        zip_with(
            array_prepend(spans.end, 0L), array_append(spans.start, n_bytes),
            (start, end) -> CAST(substring(text, CAST(start + 1 AS int), CAST(end - start AS int)) AS string)),
        '') AS binary)
"""


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, block_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Occurrences may be in the same text and may overlap, and all of them are removed. Matching uses the original input
    and never crosses document boundaries. A duplicate row counts as another occurrence; null text is treated as empty.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets with
    exclusive ends, and the ``kept`` bytes. Removal may split a multi-byte character; ``make_valid_utf8`` repairs that.
    ``block_bytes`` is the approximate amount of text suffix-sorted at once and does not affect the result.
    """
    if length < MIN_DEPTH:
        raise ValueError(f"length must be at least {MIN_DEPTH}")
    texts = keyed_texts(docs).withColumnRenamed("row", "id")
    gram_sizes = (length // 8, length - length // 12, length)
    with workspace(docs.sparkSession) as ws:
        runs = _find_repeated_runs(
            ws,
            texts.withColumn("copies", F.lit(1).cast("bigint")),
            length,
            gram_sizes,
            block_bytes,
        )
        byte_range = F.expr(
            f"struct(first AS start, first + windows + {length - 1} AS end)"
        )
        ranges_by_text = runs.groupBy("id").agg(
            F.sort_array(F.collect_set(byte_range)).alias("covered")
        )
        spans = materialize(
            ranges_by_text.selectExpr("id", f"{_MERGED_SPANS_SQL} AS spans")
        )
    # A shuffle hash join built on the small side avoids sorting the texts and spilling them to disk.
    texts_with_spans = texts.join(spans.hint("shuffle_hash"), "id", "left").selectExpr(
        "id.doc_id",
        "text",
        "CAST(length(text) AS bigint) AS n_bytes",
        "coalesce(spans, array()) AS spans",
    )
    return texts_with_spans.selectExpr(
        "doc_id", "n_bytes", "spans", f"{_REMAINING_TEXT_SQL} AS kept"
    )


def _find_repeated_runs(
    ws: Workspace,
    texts: DataFrame,
    length: int,
    gram_sizes: Sequence[int],
    block_bytes: int,
) -> DataFrame:
    """Return disjoint runs (``id``, ``first``, ``windows``) covering the start offsets of repeated windows.

    Keys are computed from ``gram_sizes[0]`` bytes. Texts with ``copies`` > 1 are used for matching but produce no runs.
    """
    occurrences = ws.store(_find_shared_segments(ws, texts, length, gram_sizes[0]))
    segments = ws.store(
        occurrences.groupBy("key", "digest", "windows", "text").agg(
            F.sum("copies").alias("copies")
        )
    )
    # No salting once keys span the full window: a key's segments then differ only in how often they repeat one byte.
    num_salts = (
        F.ceil(F.sum(F.col("windows") + length) / block_bytes)
        if len(gram_sizes) > 1
        else F.lit(1)
    )
    hot_keys = ws.store(
        segments.groupBy("key").agg(num_salts.alias("salts")).filter("salts > 1")
    )
    salted = segments.join(hot_keys, "key", "left").withColumn(
        "key", F.expr("xxhash64(key, pmod(hash(digest), salts))")
    )

    schema = "digest binary, first bigint, windows bigint, copies bigint, text binary"
    partitioned = salted.repartition("key").sortWithinPartitions("key")
    block_runs, metrics = ws.store_measured(
        map_batches(
            partitioned, _sort_blocks, schema, length=length, block_bytes=block_bytes
        ),
        passed_on=F.count("text"),
    )
    runs = block_runs.filter(F.isnull("copies")).select("digest", "first", "windows")
    if metrics["passed_on"]:
        forwarded = block_runs.filter(F.isnotnull("copies")).selectExpr(
            "struct(digest, first) AS id", "text", "copies"
        )
        cross_block_runs = _find_repeated_runs(
            ws, forwarded, length, gram_sizes[1:], block_bytes
        )
        runs = runs.union(
            cross_block_runs.selectExpr("id.digest", "id.first + first", "windows")
        )
    segment_offsets = occurrences.filter("copies = 1").selectExpr(
        "id", "digest", "first AS offset"
    )
    return segment_offsets.join(runs, "digest").selectExpr(
        "id", "offset + first AS first", "windows"
    )


def _find_shared_segments(
    ws: Workspace, texts: DataFrame, length: int, gram: int
) -> DataFrame:
    """Return the segments whose key has more than one anchor, with each segment's bytes in ``text``."""
    schema = f"id {dict(texts.dtypes)['id']}, first bigint, windows bigint, key bigint, anchors bigint"
    segments = ws.store(
        map_batches(texts, _segment_texts, schema, length=length, gram=gram)
    )
    shared_keys = build_lookup(segments, ["key"], anchors=F.sum("anchors")).filter(
        "anchors > 1"
    )
    candidates = (
        segments.join(shared_keys.hint("shuffle_hash"), "key", "left_semi")
        .groupBy("id")
        .agg(F.collect_set(F.struct("first", "windows", "key")).alias("wanted"))
    )
    segment_text = F.expr(
        f"substring(text, CAST(first + 1 AS int), CAST(windows + {length - 1} AS int))"
    )
    exploded = texts.join(candidates.hint("shuffle_hash"), "id").select(
        "id", "copies", "text", F.inline("wanted")
    )
    return exploded.withColumn("text", segment_text).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )


def _segment_texts(batches: Batches, length: int, gram: int) -> Batches:
    for batch, texts in iter_batches_with_texts(batches):
        chunks = [
            (row, chunk)
            for row, text in enumerate(texts)
            for chunk in iter_segments(text, length, gram)
        ]
        if chunks:
            rows = np.repeat(
                [row for row, _ in chunks], [chunk.shape[1] for _, chunk in chunks]
            )
            first, windows, key, anchors = np.concatenate(
                [chunk for _, chunk in chunks], axis=1
            )
            yield pa.record_batch(
                [
                    batch["id"].take(rows),
                    first,
                    windows,
                    key,
                    anchors * batch["copies"].to_numpy()[rows],
                ],
                ["id", "first", "windows", "key", "anchors"],
            )


def _sort_blocks(batches: Batches, length: int, block_bytes: int) -> Batches:
    for batch, bounds in rebatch_by_key(batches, "key"):
        key_sizes = np.add.reduceat(batch["windows"].to_numpy() + length, bounds[:-1])
        for start, end in chunk_by_size(key_sizes, block_bytes):
            yield from _find_runs_in_block(batch[bounds[start] : bounds[end]], length)


def _find_runs_in_block(block: pa.RecordBatch, length: int) -> Batches:
    """Yield runs of repeated windows and, for salted keys, runs of distinct windows with ``text`` and ``copies``."""
    text = b"".join(block["text"].to_pylist())
    windows = block["windows"].to_numpy()
    is_salted = block["salts"].is_valid().to_numpy(zero_copy_only=False)
    offsets = counts_to_offsets(windows + length - 1)
    window_starts = concat_ranges(offsets[:-1], windows)
    is_repeated, is_forwarded = np.zeros((2, len(text)), bool)
    is_repeated[window_starts] = np.repeat(block["copies"].to_numpy() > 1, windows)
    for order, is_group_start in SuffixSorter(text, length).buckets(
        window_starts, _SUFFIXES_PER_BUCKET
    ):
        is_repeated[order[is_tied(is_group_start)]] = True
        if is_salted.any():
            is_forwarded[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = (
                True
            )
    is_forwarded[window_starts] &= np.repeat(is_salted, windows)

    for mask, copies in (
        (is_repeated, None),
        (is_forwarded & ~is_repeated, 1),
        (is_forwarded & is_repeated, 2),
    ):
        starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        segment_indices = np.searchsorted(offsets, starts, side="right") - 1
        texts = [
            copies and text[start : end + length - 1]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "digest": block["digest"].take(segment_indices),
                "first": starts - offsets[segment_indices],
                "windows": ends - starts,
                "copies": pa.array([copies] * len(starts), pa.int64()),
                "text": pa.array(texts, pa.binary()),
            }
        )
