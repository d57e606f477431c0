"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020) for a batch of documents.

Shingle hashes are partitioned into buckets. Each bucket stores only the leading-zero count and the
next ten bits of its minimum hash, in a two-byte register where MinHash needs eight bytes. Different
hashes can therefore collide, so the expected number of collisions is subtracted from the match count.
"""

from __future__ import annotations

import numpy as np

from tidetally.llm.arrays import Ragged, combine_hashes, drop_consecutive_duplicates

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10


def compute_registers(shingle_sets: Ragged) -> np.ndarray:
    """Return one row of registers per shingle set; 0 marks an empty bucket."""
    shift = np.uint64(64 - BUCKET_BITS)
    min_hashes = drop_consecutive_duplicates(shingle_sets, shingle_sets.values >> shift)
    # Take the 52 bits after the bucket index, which a double can represent exactly.
    suffix_bits = np.maximum(
        min_hashes.values << np.uint64(BUCKET_BITS) >> np.uint64(12), 1
    )
    fraction, bit_length = np.frexp(suffix_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(shingle_sets.lengths), BUCKETS), np.uint16)
    registers[min_hashes.owners(), min_hashes.values >> shift] = (
        53 - bit_length
    ) << MANTISSA_BITS | mantissa
    return registers


def rows_per_band(threshold: float, max_fnr: float) -> int:
    """Return the largest LSH band size with a false negative rate of at most ``max_fnr`` at similarity ``threshold``."""
    return max(
        (
            rows
            for rows in range(1, 33)
            if (1 - threshold**rows) ** (BUCKETS // rows) <= max_fnr
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return an LSH key for each band of each sketch. Every sketch must have a non-empty bucket.

    Densification fills each empty bucket from the first non-empty one in its own random probe sequence
    (Shrivastava, 2017). Without it, short texts would collide on their empty bands.
    """
    probe_order = (
        np.random.default_rng(0)
        .permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
        .T
    )
    dense = registers.copy()
    sketch_idx, bucket_idx = np.nonzero(dense == 0)
    for source_buckets in probe_order:
        dense[sketch_idx, bucket_idx] = fill_values = registers[
            sketch_idx, source_buckets[bucket_idx]
        ]
        sketch_idx = sketch_idx[fill_values == 0]
        bucket_idx = bucket_idx[fill_values == 0]
    num_bands = BUCKETS // band_size
    banded = (
        dense[:, : num_bands * band_size]
        .reshape(-1, num_bands, band_size)
        .astype(np.uint64)
    )
    return combine_hashes(
        [np.arange(1, num_bands + 1, dtype=np.uint64), *np.moveaxis(banded, 2, 0)]
    ).view(np.int64)


def expected_collisions(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of sizes ``n`` and ``m``."""
    a = n[:, None] / BUCKETS
    b = m[:, None] / BUCKETS
    upper = 2.0 ** -np.arange(40)
    p_same_leading_zeros = (
        a * b / (a + b) * (np.exp(-(a + b) * upper / 2) - np.exp(-(a + b) * upper))
    )
    return BUCKETS * (p_same_leading_zeros * upper / 2 ** (MANTISSA_BITS + 1)).sum(
        axis=1
    )


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of each pair of sketches and the number of buckets used."""
    used_buckets = np.count_nonzero(a | b, axis=1)
    matches = np.count_nonzero(a == b, axis=1) - (BUCKETS - used_buckets)
    sizes, inverse = np.unique(n + 1j * m, return_inverse=True)
    return (
        matches - expected_collisions(sizes.real, sizes.imag)[inverse]
    ) / used_buckets, used_buckets
