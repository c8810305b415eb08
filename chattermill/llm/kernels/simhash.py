"""Sliding-window SimHash fingerprints and exact Hamming radius search."""

import numpy as np

from chattermill.llm.kernels.arrays import counts_to_offsets, concat_ranges

_BLOCKS = 8
_BLOCK_VALUES = 256
_BLOCK_STARTS = np.arange(_BLOCKS) * _BLOCK_VALUES


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the 64-bit SimHash of the window of weighted features at each start, using a single prefix sum."""
    signs = (
        2 * np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8)
        - 1
    )
    prefix_sums = np.zeros((len(hashes) + 1, 64), np.int64)
    np.cumsum(signs * weights[:, None], axis=0, out=prefix_sums[1:])
    return (
        np.packbits(prefix_sums[starts + window_size] > prefix_sums[starts], axis=1)
        .view(np.uint64)
        .ravel()
    )


class HammingIndex:
    """Multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

    A fingerprint is indexed by each of its eight bytes. Two fingerprints within distance ``radius`` differ by at most
    ``radius // 8`` bits in some byte, so probing those neighbours of every byte produces no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._stored, self._radius = fingerprints, radius
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        buckets = _bucket_indices(fingerprints).ravel()
        self._filed = np.argsort(buckets) // _BLOCKS
        self._offsets = counts_to_offsets(
            np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES)
        )

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all pairs within the Hamming radius."""
        buckets = (_bucket_indices(queries)[:, :, None] ^ self._flips).reshape(
            len(queries), -1
        )
        counts = self._offsets[buckets + 1] - self._offsets[buckets]
        query_indices = np.repeat(np.arange(len(queries)), counts.sum(axis=1))
        stored_indices = self._filed[
            concat_ranges(self._offsets[buckets].ravel(), counts.ravel())
        ]
        is_match = (
            np.bitwise_count(queries[query_indices] ^ self._stored[stored_indices])
            <= self._radius
        )
        return np.divmod(
            np.unique(
                query_indices[is_match] * len(self._stored) + stored_indices[is_match]
            ),
            len(self._stored),
        )


def _bucket_indices(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint8).reshape(-1, _BLOCKS) + _BLOCK_STARTS
