"""Minimizer-based text segmentation that gives identical windows the same key regardless of position.

A window's key is its minimizer, the minimum hash of its byte n-grams. Adjacent windows usually share a minimizer,
and a segment is a run of windows with the same one.
"""

from collections.abc import Iterator

import numpy as np

from chattermill.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    sliding_8byte_view,
    is_run_start,
    mix64,
)

_POSITION_BITS = 12
_MAX_WINDOWS = 1 << _POSITION_BITS


def iter_segments(
    text: bytes, window_size: int, ngram_size: int
) -> Iterator[np.ndarray]:
    """Yield arrays with one column per segment and four rows: start offset, window count, key and anchor count.

    An anchor is the position of a window's minimizer. Identical windows have it at the same relative offset, so a
    key with only one anchor in the whole corpus cannot belong to a duplicate window.
    """
    for chunk_start in range(0, len(text) - window_size + 1, _MAX_WINDOWS):
        hashes = _hash_ngrams(
            text[chunk_start : chunk_start + _MAX_WINDOWS + window_size - 1], ngram_size
        )
        anchors = _sliding_argmin(hashes, window_size - ngram_size + 1)
        anchor_changes = np.flatnonzero(is_run_start(anchors))
        keys = hashes[anchors[anchor_changes]]
        key_changes = np.flatnonzero(is_run_start(keys))
        starts = anchor_changes[key_changes]
        window_counts = np.append(starts[1:], len(anchors)) - starts
        yield np.stack(
            [
                chunk_start + starts,
                window_counts,
                keys[key_changes].view(np.int64),
                np.append(key_changes[1:], len(anchor_changes)) - key_changes,
            ]
        )


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    hashes = mix64(sliding_8byte_view(data).copy())
    hashed_bytes = 8
    while hashed_bytes < ngram_size:
        step = min(hashed_bytes, ngram_size - hashed_bytes)
        prefix_hashes = hashes[:-step] * GOLDEN_GAMMA
        prefix_hashes ^= prefix_hashes >> 29
        hashes = prefix_hashes + hashes[step:]
        hashed_bytes = hashed_bytes + step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing only the high bits."""
    index_bits = (_MAX_WINDOWS + window_size).bit_length()
    packed_mins = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        width = width + step
    return (packed_mins & ((1 << index_bits) - 1)).view(np.int64)
