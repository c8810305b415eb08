"""A read-only, memory-mapped key-value store for byte strings.

A file starts with 64-bit words: the shard ID, the entry count n, the n sorted xxHash digests of the keys, and
2n + 1 offsets into the data section. The data section follows, with each key and its value in digest order.
"""

import mmap
from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

from chattermill.llm.kernels.arrays import counts_to_offsets


def hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit xxHash of each key."""
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


def serialize_shard(
    shard_id: int, digests: np.ndarray, keys: Sequence[bytes], values: Sequence[bytes]
) -> bytes:
    """Encode one shard in the on-disk format."""
    order = np.argsort(digests)
    strings = [
        string
        for entry_idx in order.tolist()
        for string in (keys[entry_idx], values[entry_idx])
    ]
    header = (
        [shard_id, len(keys)],
        digests[order],
        counts_to_offsets([len(string) for string in strings]),
    )
    return b"".join(
        [*(np.asarray(part).astype("<u8").tobytes() for part in header), *strings]
    )


class DigestArray:
    """A memory-mapped shard. Pages are loaded on demand and shared across processes."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self._bytes = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.shard, num_entries = np.frombuffer(self._bytes, "<u8", 2).tolist()
        header = np.frombuffer(self._bytes, "<u8", 3 * num_entries + 3)
        self._digests = header[2 : 2 + num_entries]
        self._offsets = header[2 + num_entries :]
        self._strings_start = header.nbytes

    def find(
        self, digests: np.ndarray, keys: Sequence[bytes]
    ) -> Iterator[tuple[int, bytes]]:
        """Yield the input index and value of each key found, comparing full keys to rule out hash collisions."""
        starts = np.searchsorted(self._digests, digests)
        hits = np.flatnonzero(
            self._digests[np.minimum(starts, len(self._digests) - 1)] == digests
        )
        ends = np.searchsorted(self._digests, digests[hits], side="right")
        for key_idx, start, end in zip(
            hits.tolist(), starts[hits].tolist(), ends.tolist()
        ):
            for entry_idx in range(start, end):
                if self._string(2 * entry_idx) == keys[key_idx]:
                    yield key_idx, self._string(2 * entry_idx + 1)

    def _string(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2].tolist()
        return self._bytes[self._strings_start + start : self._strings_start + end]
