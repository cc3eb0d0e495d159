"""HyperMinHash sketches of sets (Yu and Weber, "MinHash in LogLog space", 2017).

A sketch has one 16-bit register per bucket: the number of leading zeros in the bucket's minimum
hash, plus one, followed by the next ``MANTISSA_BITS`` bits. The register of an empty bucket is 0.
"""

from __future__ import annotations

import numpy as np

from cleanmart.llm.arrays import mix64, offsets_to_run_ids

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# A double stores this many bits exactly, so frexp gives leading zeros and mantissa without a loop.
_VALUE_BITS = 53


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each run of 64-bit ``hashes`` delimited by ``offsets``."""
    empty_sentinel = 1 << _VALUE_BITS
    min_hashes = np.full((len(offsets) - 1) * BUCKETS, empty_sentinel, np.int64)
    register_idx = offsets_to_run_ids(offsets) * BUCKETS + (
        hashes % np.uint64(BUCKETS)
    ).view(np.int64)
    np.minimum.at(
        min_hashes,
        register_idx,
        (hashes >> np.uint64(64 - _VALUE_BITS)).view(np.int64) | 1,
    )
    fraction, bit_length = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (_VALUE_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa
    return registers.astype("<u2").reshape(-1, BUCKETS)


def rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band size that satisfies ``miss_rate`` for pairs at ``threshold``."""
    band_sizes = range(1, 17)
    return max(
        (n for n in band_sizes if (1 - threshold**n) ** (BUCKETS // n) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` registers to a 64-bit key. Sketches must be non-empty."""
    n_bands = BUCKETS // band_size
    indexed_registers = _densify(registers) * BUCKETS + np.arange(BUCKETS)
    hashes = mix64(indexed_registers[:, : n_bands * band_size]).reshape(
        len(registers), n_bands, band_size
    )
    return hashes.sum(axis=2).view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of matching registers, corrected for collisions.

    Input shapes follow NumPy broadcasting rules.
    """
    n_nonempty = np.count_nonzero(left | right, axis=-1)
    n_matching = n_nonempty - np.count_nonzero(left != right, axis=-1)
    return (n_matching - expected_collisions(left_sizes, right_sizes)) / np.maximum(
        n_nonempty, 1
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions for two disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima collide if they have
    the same exponent and fall into the same one of its 2 ** MANTISSA_BITS intervals. This is the
    closed form of the sum over all exponents.
    """
    total_size = np.maximum(left_sizes + right_sizes, 1)
    load_factor = total_size / BUCKETS
    both_nonempty = 1 - (1 + load_factor) * np.exp(-load_factor)
    size_balance = (left_sizes / total_size) * (right_sizes / total_size)
    return (
        BUCKETS * size_balance * both_nonempty / (2 * np.log(2) * (1 << MANTISSA_BITS))
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones so that short texts don't all collide on empty bands.

    Each bucket tries donor buckets in its own fixed order (Shrivastava, "Optimal Densification for
    Fast and Accurate Minwise Hashing", 2017). Each output value encodes the register and the index
    of its donor bucket.
    """
    donors = np.tile(np.arange(BUCKETS), (len(registers), 1))
    ranks = _donor_ranks()
    for row in np.flatnonzero((registers == 0).any(axis=1)):
        donors[row] = ranks[registers[row] != 0].min(axis=0) % BUCKETS
    return (
        np.take_along_axis(registers, donors, axis=1).astype(np.int64) * BUCKETS
        + donors
    )


def _donor_ranks() -> np.ndarray:
    """Return ``rank * BUCKETS + donor`` indexed by (donor, bucket). A bucket's own rank is 0."""
    hashes = mix64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS)
    np.fill_diagonal(hashes, 0)
    ranks = hashes.argsort(axis=0).argsort(axis=0)
    return (ranks * BUCKETS + np.arange(BUCKETS)[:, None]).astype(np.uint16)
