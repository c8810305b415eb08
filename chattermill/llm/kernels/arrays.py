"""Helpers for hashing and for ragged arrays stored as flat values plus per-row counts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.typing import ArrayLike

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_8byte_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return a zero-copy view of the 8-byte word starting at each byte offset."""
    return np.ndarray((len(data) - 7,), dtype, data, strides=(1,))


def counts_to_offsets(counts: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: ArrayLike, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def chunk_by_size(sizes: ArrayLike, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges. A chunk may exceed ``target_size``, but by less than its last item."""
    return pairwise(run_bounds(counts_to_offsets(sizes)[:-1] // target_size).tolist())
