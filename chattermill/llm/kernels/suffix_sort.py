"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

The sample of suffixes starting at the cover's residues is ranked first. For any two positions, some shift smaller
than the period maps both into the sample, so ties longer than one period are broken by two precomputed ranks.
The requested suffixes are then sorted one bucket at a time, without materialising the full suffix array.
"""

from collections.abc import Iterator

import numpy as np

from chattermill.llm.kernels.arrays import sliding_8byte_view, is_run_start

_PERIOD = 32
# Every residue modulo the period is the difference of two of these.
_DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
_OVERSAMPLING = 32

MIN_DEPTH = 2 * _PERIOD

_IN_COVER = np.isin(
    np.add.outer(np.arange(_PERIOD), np.arange(_PERIOD)) % _PERIOD, _DIFFERENCE_COVER
)
_SHIFT = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts suffixes of a text by their first ``depth`` bytes. Each suffix must be at least ``depth`` bytes long."""

    def __init__(self, text: bytes, depth: int) -> None:
        self._eights = sliding_8byte_view(text + bytes(_PERIOD + 7), ">u8").astype(
            np.uint64
        )
        rank_depth = (depth - _PERIOD) // _PERIOD * _PERIOD
        self._tail = [min(offset, depth - 8) for offset in range(rank_depth, depth, 8)]
        self._ranks = self._sample_ranks(len(text), rank_depth)

    def buckets(
        self, starts: np.ndarray, bucket_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each suffix array bucket as sorted start offsets and a mask marking where runs of ties begin."""
        step = max(bucket_size // _OVERSAMPLING, 1)
        sample, _ = self._sorted(starts[::step])
        for splitter in sample[bucket_size // step :: bucket_size // step]:
            in_bucket = self._compare(starts, np.full(len(starts), splitter)) < 0
            yield self._sorted(starts[in_bucket])
            starts = starts[~in_bucket]
        yield self._sorted(starts)

    def _sample_ranks(self, text_length: int, depth: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Shifting by a multiple of the period stays in the sample."""
        sample = np.add.outer(
            np.arange(0, text_length, _PERIOD), _DIFFERENCE_COVER
        ).ravel()
        order, run_start_mask = self._sorted_by_period(sample[sample < text_length])
        ranks = np.zeros(text_length + depth, np.int32)
        ranks[order] = np.cumsum(run_start_mask, dtype=np.int32)
        prefix_length = _PERIOD
        while prefix_length < depth:
            step = min(prefix_length, depth - prefix_length)
            _break_ties(order, run_start_mask, ranks[step:][order])
            ranks[order] = np.cumsum(run_start_mask, dtype=np.int32)
            prefix_length += step
        return ranks

    def _sorted_by_period(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = starts[np.argsort(self._eights[starts])]
        run_start_mask = is_run_start(self._eights[order])
        for offset in range(8, _PERIOD, 8):
            _break_ties(order, run_start_mask, self._eights[offset:][order])
        return order, run_start_mask

    def _sorted(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first ``_PERIOD`` bytes, then run a vectorised three-way quicksort on the remaining ties."""
        order, run_start_mask = self._sorted_by_period(starts)
        tied_indices = np.flatnonzero(is_tied(run_start_mask))
        while len(tied_indices):
            tied_suffixes = order[tied_indices]
            tie_start_mask = run_start_mask[tied_indices]
            bounds = np.append(np.flatnonzero(tie_start_mask), len(tied_indices))
            pivots = np.repeat(
                tied_suffixes[(bounds[:-1] + bounds[1:]) // 2], np.diff(bounds)
            )
            signs = self._compare(tied_suffixes, pivots, equal_bytes=_PERIOD)
            _break_ties(tied_suffixes, tie_start_mask, signs)
            order[tied_indices], run_start_mask[tied_indices] = (
                tied_suffixes,
                tie_start_mask,
            )
            tied_indices = tied_indices[(signs != 0) & is_tied(tie_start_mask)]
        return order, run_start_mask

    def _compare(
        self, left: np.ndarray, right: np.ndarray, equal_bytes: int = 0
    ) -> np.ndarray:
        """Return -1, 0 or 1 per pair, comparing the first ``_PERIOD`` bytes, then sample ranks, then trailing bytes."""
        signs = np.zeros(len(left), np.int32)
        pending = np.flatnonzero(left != right)
        left, right = left[pending], right[pending]
        for offset in (*range(equal_bytes, _PERIOD, 8), None, *self._tail):
            if offset is None:
                shift = _SHIFT[left & (_PERIOD - 1), right & (_PERIOD - 1)]
                left_keys = self._ranks[left + shift]
                right_keys = self._ranks[right + shift]
            else:
                left_keys = self._eights[offset:][left]
                right_keys = self._eights[offset:][right]
            differs = left_keys != right_keys
            if differs.any():
                signs[pending[differs]] = np.where(
                    left_keys[differs] < right_keys[differs], -1, 1
                )
                pending = pending[~differs]
                left = left[~differs]
                right = right[~differs]
        return signs


def is_tied(run_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the items in a sorted sequence that equal a neighbour, given its run-start mask."""
    tied_mask = ~run_start_mask
    tied_mask[:-1] |= ~run_start_mask[1:]
    return tied_mask


def _break_ties(
    order: np.ndarray, run_start_mask: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each run of ties by a secondary key, updating all three arrays in place. Skip runs with a constant key."""
    key_changed = is_run_start(keys) & ~run_start_mask
    if not key_changed.any():
        return
    run_ids = np.cumsum(run_start_mask)
    needs_sort = np.zeros(run_ids[-1] + 1, bool)
    needs_sort[run_ids[key_changed]] = True
    indices = np.flatnonzero(needs_sort[run_ids])
    by_key = indices[np.argsort(keys[indices])]
    by_run_and_key = by_key[
        np.sort(run_ids[by_key] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
    ]
    order[indices], keys[indices] = order[by_run_and_key], keys[by_run_and_key]
    run_start_mask |= is_run_start(keys)
