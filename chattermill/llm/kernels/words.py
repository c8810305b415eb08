"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from chattermill.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    sliding_8byte_view,
    is_run_start,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators)).lower()


WHITESPACE_TABLE = _build_translation_table(string.whitespace)
"""Translation table that treats ASCII whitespace as word separators and lowercases A to Z."""

PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)
"""Like ``WHITESPACE_TABLE``, but also treats ASCII punctuation as word separators."""


class RaggedHashes(NamedTuple):
    """A ragged array of hashes, stored as flat values plus a count per text."""

    values: np.ndarray
    counts: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        """Return a view of each text's hashes."""
        return [
            self.values[start:end]
            for start, end in pairwise(counts_to_offsets(self.counts).tolist())
        ]


def hash_words(
    texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TABLE
) -> tuple[RaggedHashes, np.ndarray]:
    """Split the texts into words and return each word's hash and length in bytes."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = sliding_8byte_view(data)
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[word_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(chunks) + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        counts_to_offsets(extra_chunk_counts)[:-1],
    )

    counts = np.diff(
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in texts]))
    )
    return RaggedHashes(mix64(hashes), counts), lengths


def hash_shingles(words: RaggedHashes, width: int) -> RaggedHashes:
    """Hash each shingle of ``width`` words. Shorter texts produce one shingle, or none if they have no words."""
    offsets = counts_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.values
    rolling_hashes = padded[: offsets[-1]].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step + offsets[-1]]
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return RaggedHashes(
        mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)]), counts
    )


def distinct(hashes: RaggedHashes) -> RaggedHashes:
    """Return each text's hashes, deduplicated and sorted in ascending order."""
    sorted_hashes = RaggedHashes(hashes.values.copy(), hashes.counts)
    for values in sorted_hashes.by_text():
        values.sort()
    offsets = counts_to_offsets(hashes.counts)
    run_start_mask = is_run_start(sorted_hashes.values)
    run_start_mask[offsets[:-1][hashes.counts > 0]] = True
    unique_indices = np.flatnonzero(run_start_mask)
    return RaggedHashes(
        sorted_hashes.values[unique_indices],
        np.diff(np.searchsorted(unique_indices, offsets)),
    )


def build_shingle_sets(texts: Sequence[bytes], width: int) -> RaggedHashes:
    """Return the set of word shingle hashes for each text."""
    return distinct(hash_shingles(hash_words(texts)[0], width))
