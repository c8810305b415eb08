"""A minimal perfect hash function for 128-bit keys, using about 3.3 bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Each level is a
bit array with a bit set for every collision-free key; colliding keys move to the next level. A key's slot is the
rank of its bit, i.e. the number of set bits before it.
"""

from collections.abc import Sequence

import numpy as np

from chattermill.llm.kernels.arrays import mix64, counts_to_offsets

_SLOTS_PER_KEY = 2


class PerfectHash:
    """Maps a fixed set of n keys onto slots 0 to n - 1. Each key is a row of two unsigned 64-bit words."""

    def __init__(self, level_sizes: Sequence[int], bitmap: bytes) -> None:
        self.level_sizes, self.marks = level_sizes, bitmap
        self._words = np.frombuffer(bitmap, "<u8")
        self._marks_before = counts_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for the given keys, which must be unique."""
        level_sizes, level_bitmaps = [], []
        while len(keys):
            num_bits = -(-_SLOTS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_to_slots(keys, len(level_sizes), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            level_sizes.append(num_bits)
            level_bitmaps.append(np.packbits(is_unique, bitorder="little").tobytes())
            keys = keys[~is_unique[positions]]
        return cls(level_sizes, b"".join(level_bitmaps))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, num_bits in enumerate(self.level_sizes):
            positions = level_offset + _hash_to_slots(keys[pending], level, num_bits)
            prefix_bits = self._words[positions >> 6] << (63 - (positions & 63)).view(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._marks_before[positions[is_set] >> 6]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            pending = pending[~is_set]
            level_offset = level_offset + num_bits
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(num_bits)
    ).view(np.int64)
