"""HyperMinHash: MinHash with the memory footprint of HyperLogLog (Yu and Weber, 2017).

The top bits of a hash select its bucket, and the rest are interpreted as a fraction in [0, 1). Each
bucket's minimum is stored in a 16-bit register as the position of its leading 1 and the next ten
bits. An empty bucket is stored as 0.
"""

import numpy as np

from ordersieve.llm import arrays

NUM_BUCKETS = 256
_BUCKET_BITS = 8
_FRACTION_BITS = 52
_MANTISSA_BITS = 10
_BUCKET_SEEDS = arrays.splitmix64(np.arange(1, NUM_BUCKETS + 1, dtype=np.uint64))
# Each bucket's probe sequence: its own pseudorandom permutation of all buckets.
_DENSIFICATION_ORDER = np.argsort(
    arrays.splitmix64(_BUCKET_SEEDS[:, None] + np.arange(NUM_BUCKETS, dtype=np.uint64))
)


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Each set must be sorted ascending."""
    flat_indices = arrays.parent_indices(offsets) * NUM_BUCKETS + (
        hashes >> 64 - _BUCKET_BITS
    ).astype(np.int64)
    min_indices = arrays.run_offsets(flat_indices)[:-1]
    fractions = hashes[min_indices] << _BUCKET_BITS >> 64 - _FRACTION_BITS
    significands, exponents = np.frexp(fractions.clip(min=1).astype(np.float64))
    leading_zeros = _FRACTION_BITS - exponents
    mantissas = ((2 * significands - 1) * (1 << _MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros((len(offsets) - 1, NUM_BUCKETS), np.uint16)
    registers.flat[flat_indices[min_indices]] = (
        leading_zeros + 1 << _MANTISSA_BITS | mantissas
    )
    return registers


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket it probes (Shrivastava, 2017)."""
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER.T:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = registers[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return one row of LSH band keys per sketch.

    Two sets with Jaccard similarity J share each key with probability J**band_size.
    """
    num_bands = NUM_BUCKETS // band_size
    bucket_hashes = arrays.splitmix64(_densify(registers) + _BUCKET_SEEDS)[
        :, : num_bands * band_size
    ]
    return (
        bucket_hashes.reshape(len(registers), num_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def estimate_cardinalities(registers: np.ndarray) -> np.ndarray:
    """Return the maximum likelihood estimate of each set's cardinality from its bucket minima."""
    positions, mantissas = np.divmod(registers.astype(np.int32), 1 << _MANTISSA_BITS)
    fractions = np.ldexp(1 + mantissas / (1 << _MANTISSA_BITS), -positions)
    return NUM_BUCKETS * np.count_nonzero(registers, axis=1) / fractions.sum(axis=1)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


class Sketches:
    """Sketches of non-empty sets, preprocessed for one-to-many comparisons."""

    def __init__(self, registers: np.ndarray):
        self._registers = registers
        self._empty = np.packbits(registers == 0, axis=1).view(np.uint64)
        items_per_bucket = estimate_cardinalities(registers)[:, None] / NUM_BUCKETS
        survival_probs = np.exp(
            -items_per_bucket * np.exp2(-np.arange(_FRACTION_BITS // 2))
        )
        self._position_odds = np.diff(survival_probs)

    def jaccard(
        self, index: int, other_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated Jaccard similarities and the number of buckets used for each.

        Unrelated sets collide in a bucket when their leading-1 position and mantissa match by
        chance. The expected number of collisions for sets of these sizes is subtracted.
        """
        match_bits = np.packbits(
            self._registers[other_indices] == self._registers[index], axis=1
        )
        num_matches = _popcount(match_bits.view(np.uint64))
        num_both_empty = _popcount(self._empty[other_indices] & self._empty[index])
        same_position_prob = (
            self._position_odds[other_indices] @ self._position_odds[index]
        )
        expected_collisions = NUM_BUCKETS * same_position_prob / (1 << _MANTISSA_BITS)
        return (num_matches - num_both_empty - expected_collisions) / (
            NUM_BUCKETS - num_both_empty
        ), NUM_BUCKETS - num_both_empty
