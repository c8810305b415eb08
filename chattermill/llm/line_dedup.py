"""Boilerplate line deduplication using a sharded minimal perfect hash.

A single aggregation computes the document frequency of each distinct line hash. Each shard of hashes then gets a
minimal perfect hash that indexes three flat arrays: fingerprints, counts, and the ids of the documents that retain the
lines. Documents probe these arrays, which avoids a join on lines. A line that occurs in only one document is always
retained, so it is not indexed: its fingerprint lookup simply misses.

Tasks build and memory-map the shards, at about 20 bytes per repeated line, so no text is shuffled. If the index is too
large for an executor's disk, the probes are shuffled to the shards instead and the matches are joined to the documents.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.llm.documents import ROW_KEY_DDL, keyed_documents, keyed_texts
from chattermill.llm.kernels.perfect_hash import PerfectHash
from chattermill.llm.shard_files import ShardFiles
from chattermill.llm.tasks import (
    Batches,
    to_list_array,
    make_arrow_udf,
    map_batches,
    iter_text_chunks,
    iter_batches_with_texts,
)
from chattermill.storage.scratch import materialize, workspace

_PROBES_PER_TASK = 1 << 20
_NULL_ID_SENTINEL = np.iinfo(np.int64).min
_INDEX_SCHEMA = "shard bigint, content binary, occurrences bigint"
_MAX_BYTES_PER_LINE = 21
_MAX_BYTES_PER_HEADER = 4096
_EDIT_TYPE = pa.struct(
    [("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.binary())]
)
_EDIT_DDL = "struct<n_lines: bigint, n_dropped: bigint, text: binary>"


def line_report(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5, **index_options: int
) -> DataFrame:
    """Drop lines repeated across documents and return ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``.

    Texts are split on line feeds; a null or empty text counts as one empty line and is left unchanged. Each line is
    normalised to a key by trimming ASCII whitespace and lowercasing A to Z. If a key has at least ``min_chars`` code
    points and occurs in at least ``min_documents`` rows, its lines are dropped from all of those rows except the ones
    with the largest id. Duplicate rows count separately, and a null id sorts before any other.

    ``index_options`` never affect the result. They are ``lines_per_shard`` and ``max_copied_bytes``, the maximum index
    size to copy to each executor's disk. Above that limit, the probes are shuffled to the shards.
    """
    deduplicated = _deduplicate_lines(docs, min_chars, min_documents, **index_options)
    return deduplicated.select("doc.doc_id", "edit.n_lines", "edit.n_dropped", "text")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5, **index_options: int
) -> DataFrame:
    """Drop repeated lines from ``text`` as in ``line_report``, preserving all rows and columns."""
    deduplicated = _deduplicate_lines(docs, min_chars, min_documents, **index_options)
    return deduplicated.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


def _deduplicate_lines(
    docs: DataFrame,
    min_chars: int,
    min_documents: int,
    lines_per_shard: int = 1 << 18,
    max_copied_bytes: int = 4 << 30,
) -> DataFrame:
    spark = docs.sparkSession
    lines = map_batches(
        keyed_texts(docs),
        _hash_lines,
        f"{ROW_KEY_DDL}, high bigint, low bigint",
        min_chars=min_chars,
    )
    keyed_docs = keyed_documents(docs)
    text = F.col("doc.text").cast("binary")
    with workspace(spark) as work:
        line_counts = lines.groupBy("high", "low").agg(
            F.count("*").alias("count"), F.max("row.doc_id").alias("keeper")
        )
        is_repeated = F.col("count") > 1
        line_counts, metrics = work.store_measured(
            line_counts,
            repeated=F.count_if(is_repeated),
            single=F.count_if(~is_repeated),
        )
        shards = max(math.ceil(metrics["repeated"] / lines_per_shard), 1)

        by_shard = (
            line_counts.filter(is_repeated)
            .withColumn("shard", F.pmod("high", F.lit(shards)))
            .groupBy("shard")
        )
        index = by_shard.applyInArrow(_build_shard, _INDEX_SCHEMA)

        if (
            metrics["repeated"] * _MAX_BYTES_PER_LINE + shards * _MAX_BYTES_PER_HEADER
            <= max_copied_bytes
        ):
            shard_files = ShardFiles.write(index, max_copied_bytes)
            thresholds = {"min_chars": min_chars, "min_documents": min_documents}
            probe_udf = make_arrow_udf(
                spark,
                _probe_and_edit,
                _EDIT_DDL,
                index=shard_files,
                shards=shards,
                **thresholds,
            )
            edited = keyed_docs.select(
                "doc", probe_udf(F.col("row.doc_id"), text).alias("edit")
            )
        else:
            matches = _probe_partitioned_index(
                lines,
                work.store(index),
                shards,
                metrics["single"] // shards,
                min_documents,
            )
            to_drop = materialize(
                matches.groupBy("row").agg(F.collect_set("low").alias("doomed"))
            )
            edit_udf = make_arrow_udf(
                spark, _edit_texts, _EDIT_DDL, min_chars=min_chars
            )
            edited = keyed_docs.join(to_drop, "row", "left").select(
                "doc", edit_udf(text, F.col("doomed")).alias("edit")
            )
    return edited.withColumn(
        "text", F.coalesce(F.col("edit.text").cast("string"), "doc.text")
    )


def _probe_partitioned_index(
    lines: DataFrame,
    index: DataFrame,
    shards: int,
    misses_per_shard: int,
    min_documents: int,
) -> DataFrame:
    """Return ``row`` and ``low`` for the lines to drop. Shards are replicated in proportion to their probe count."""
    index = index.withColumn(
        "copies", F.ceil((F.col("occurrences") + misses_per_shard) / _PROBES_PER_TASK)
    )
    replicas = index.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    salted_probes = (
        lines.withColumn("shard", F.pmod("high", F.lit(shards)))
        .join(index.select("shard", "copies"), "shard")
        .selectExpr(
            "shard", "pmod(xxhash64(row), copies) AS copy", "row", "high", "low"
        )
        .distinct()
    )

    def probe_shard(probes: pa.Table, replica: pa.Table) -> pa.Table:
        keys = np.stack([probes["high"].to_numpy(), probes["low"].to_numpy()], axis=1)
        doc_ids = (
            probes["row"]
            .combine_chunks()
            .field("doc_id")
            .fill_null(_NULL_ID_SENTINEL)
            .to_numpy()
        )
        shard = _Shard(np.frombuffer(replica["content"][0].as_py(), np.uint8))
        return probes.select(["row", "low"]).filter(
            shard.dooms(keys, doc_ids, min_documents)
        )

    cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(probe_shard, f"{ROW_KEY_DDL}, low bigint")


class _Shard:
    """A view over a serialised shard: a header with the shard id and five end offsets, followed by five arrays."""

    _HEADER_BYTES = 6 * 8

    def __init__(self, content: np.ndarray) -> None:
        end_offsets = content[8 : self._HEADER_BYTES].view(np.int64)
        level_sizes, bitmap, fingerprints, retained_ids, counts, _ = np.split(
            content[self._HEADER_BYTES :], end_offsets
        )
        self._hash = PerfectHash(level_sizes.view(np.int64).tolist(), bitmap.tobytes())
        self._fingerprints = fingerprints.view(np.int64)
        self._keepers = retained_ids.view(np.int64)
        self._counts = counts.view(np.uint32)

    def dooms(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the (line hash, document id) pairs to drop."""
        slots = self._hash.slots(keys.view(np.uint64))
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = np.stack([lines["high"].to_numpy(), lines["low"].to_numpy()], axis=1).view(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    by_slot = lines.take(np.argsort(perfect_hash.slots(keys)))
    counts = by_slot["count"].to_numpy()
    arrays = [
        np.array(perfect_hash.level_sizes, np.int64).tobytes(),
        perfect_hash.marks,
        by_slot["low"].to_numpy().tobytes(),
        by_slot["keeper"].fill_null(_NULL_ID_SENTINEL).to_numpy().tobytes(),
        np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32).tobytes(),
    ]
    shard_id = lines["shard"][0].as_py()
    header = np.array([shard_id, *accumulate(map(len, arrays))], np.int64).tobytes()
    return pa.table(
        {
            "shard": [shard_id],
            "content": [b"".join([header, *arrays])],
            "occurrences": [counts.sum()],
        }
    )


def _digests(lines: Sequence[bytes], min_chars: int) -> list[bytes]:
    """Return the 128-bit hash of each normalised line, or empty bytes if it is shorter than ``min_chars``."""
    return [
        (
            xxhash.xxh3_128_digest(key.lower())
            if len(key) >= min_chars
            and (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            )
            else b""
        )
        for key in map(bytes.strip, lines)
    ]


def _distinct_line_hashes(
    texts: Sequence[bytes], min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct line hashes as int64 pairs, along with the text index of each hash."""
    digest_sets = [
        set(_digests(text.split(b"\n"), min_chars)) - {b""} for text in texts
    ]
    keys = np.frombuffer(b"".join(map(b"".join, digest_sets)), np.int64).reshape(-1, 2)
    return keys, np.repeat(np.arange(len(digest_sets)), list(map(len, digest_sets)))


def _hash_lines(batches: Batches, min_chars: int) -> Batches:
    for batch, texts in iter_batches_with_texts(batches):
        keys, row_indices = _distinct_line_hashes(texts, min_chars)
        yield pa.record_batch(
            {
                "row": batch["row"].take(row_indices),
                "high": keys[:, 0],
                "low": keys[:, 1],
            }
        )


def _probe_and_edit(
    doc_ids: pa.Array,
    column: pa.Array,
    index: ShardFiles,
    shards: int,
    min_chars: int,
    min_documents: int,
) -> pa.Array:
    """Probe the index and drop matching lines. Lookups are grouped so each shard is memory-mapped once per batch."""
    key_chunks = [np.empty((0, 2), np.int64)]
    row_index_chunks = [np.empty(0, np.int64)]
    for row_slice, texts in iter_text_chunks(column):
        keys, row_indices = _distinct_line_hashes(texts, min_chars)
        key_chunks.append(keys)
        row_index_chunks.append(row_slice.start + row_indices)
    keys = np.concatenate(key_chunks)
    row_indices = np.concatenate(row_index_chunks)

    ids = doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()
    drop_mask = np.zeros(len(keys), bool)
    for path, key_indices in index.visits(keys[:, 0] % shards):
        shard = _Shard(np.asarray(np.memmap(path, mode="r")))
        drop_mask[key_indices] = shard.dooms(
            keys[key_indices], ids[row_indices[key_indices]], min_documents
        )
    return _edit_texts(
        column,
        to_list_array(
            keys[drop_mask, 1],
            np.bincount(row_indices[drop_mask], minlength=len(column)),
        ),
        min_chars,
    )


def _edit_texts(column: pa.Array, doomed: pa.Array, min_chars: int) -> pa.Array:
    edits = [pa.array([], _EDIT_TYPE)]
    for row_slice, texts in iter_text_chunks(column):
        pairs = zip(texts, doomed[row_slice].to_pylist())
        edits.append(
            pa.array(
                [_drop_lines(text, to_drop, min_chars) for text, to_drop in pairs],
                _EDIT_TYPE,
            )
        )
    return pa.concat_arrays(edits)


def _drop_lines(
    text: bytes, doomed: Sequence[int] | None, min_chars: int
) -> tuple[int, int, bytes | None]:
    """Drop lines by fingerprint and return ``(n_lines, n_dropped, text)``. The text is None if there are none to drop."""
    if not doomed:
        return text.count(b"\n") + 1, 0, None
    lines = text.split(b"\n")
    fingerprints = {np.int64(value).tobytes() for value in doomed}
    retained = [
        line
        for line, digest in zip(lines, _digests(lines, min_chars))
        if digest[8:] not in fingerprints
    ]
    return len(lines), len(lines) - len(retained), b"\n".join(retained)
