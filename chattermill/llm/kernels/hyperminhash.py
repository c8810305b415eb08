"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's hashes are partitioned into 256 buckets by their high byte. A 16-bit register encodes each bucket's minimum
hash as its leading zero count plus one and the ten bits after the leading one. Zero marks an empty bucket.
"""

import functools

import numpy as np

from chattermill.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    mix64,
    counts_to_row_indices,
)
from chattermill.llm.kernels.words import RaggedHashes

_BUCKET_BITS = 8
BUCKETS = 1 << _BUCKET_BITS
_MANTISSA_BITS = 10
_FLOAT_BITS = 53
_MAX_FALSE_NEGATIVE_RATE = 1e-5
_MARGIN_STDDEVS = 5


def sketch(sets: RaggedHashes) -> np.ndarray:
    """Build one row of registers per set. Each set's hashes must be sorted in ascending order."""
    register_indices = counts_to_row_indices(sets.counts) * BUCKETS + (
        sets.values >> (64 - _BUCKET_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(is_run_start(register_indices))
    remaining_bits = (sets.values[min_indices] << _BUCKET_BITS) >> (64 - _FLOAT_BITS)
    fraction, exponent = np.frexp((remaining_bits | 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(sets.counts), BUCKETS), np.uint16)
    registers.ravel()[register_indices[min_indices]] = (
        _FLOAT_BITS - exponent + 1
    ) << _MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float) -> int:
    """Return the widest LSH band, in registers, that meets the false negative limit at the threshold, or else 1."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (BUCKETS // width) <= _MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each LSH band of each sketch. All sketches must come from non-empty sets."""
    num_bands = BUCKETS // band_width
    densified = _densify(registers)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(band_width):
        keys = mix64(keys ^ densified[:, row * num_bands : (row + 1) * num_bands])
    return keys.view(np.int64)


@functools.cache
def _densification_order() -> np.ndarray:
    """Return a matrix whose column b is bucket b's fixed pseudorandom probe sequence over all buckets."""
    return np.argsort(
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA).reshape(
            BUCKETS, BUCKETS
        ),
        axis=0,
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones so that small sets do not match on empty buckets alone."""
    densified = registers.astype(np.uint64)
    rows, empty_buckets = np.nonzero(registers == 0)
    for probes in _densification_order():
        if not len(rows):
            break
        source_buckets = probes[empty_buckets]
        source_values = registers[rows, source_buckets]
        has_value = source_values != 0
        densified[rows[has_value], empty_buckets[has_value]] = (
            source_buckets[has_value] + 1
        ) << 16 | source_values[has_value]
        rows = rows[~has_value]
        empty_buckets = empty_buckets[~has_value]
    return densified


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint, non-empty sets of the given sizes.

    Each leading zero count covers a power-of-two interval of hash values. Within each interval, the paper's sum
    over mantissas is approximated by an integral.
    """
    lower_bounds = 0.5 ** np.arange(_BUCKET_BITS + 1, _BUCKET_BITS + 33)
    exponent = left_size + right_size - 1.0
    interval_probs = (1 - lower_bounds) ** exponent[:, None] - (
        1 - 2 * lower_bounds
    ) ** exponent[:, None]
    return (
        BUCKETS
        * (left_size / exponent * right_size)
        * (interval_probs @ lower_bounds)
        / (1 << _MANTISSA_BITS)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the collision-corrected Jaccard estimate for each pair of sketches."""
    matches = np.count_nonzero((left == right) & (left != 0), axis=1)
    return (matches - expected_collisions(left_size, right_size)) / np.count_nonzero(
        left | right, axis=1
    )


def min_candidate_estimate(threshold: float, larger_size: np.ndarray) -> np.ndarray:
    """Return the minimum Jaccard estimate at which a pair is worth verifying, given the size of its larger set."""
    return (
        threshold
        - _MARGIN_STDDEVS * np.sqrt(threshold * (1 - threshold) / BUCKETS)
        - 1 / np.minimum(larger_size, BUCKETS)
    )


def may_reach_threshold(
    left: np.ndarray,
    right: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the pairs that could reach the threshold, given their size ratio and Jaccard estimate."""
    smaller_size = np.minimum(left_size, right_size)
    larger_size = np.maximum(left_size, right_size)
    is_candidate = estimate_jaccard(
        left, right, left_size, right_size
    ) >= min_candidate_estimate(threshold, larger_size)
    return is_candidate & (smaller_size / larger_size >= threshold)
