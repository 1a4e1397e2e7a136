"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

A hash's top eight bits select one of 256 buckets. For each bucket's minimum hash, a 16-bit register
stores the number of leading zeros plus one, and the ten bits after the leading one. An empty
bucket's register is 0.
"""

import numpy as np

from ringledger.llm.hashing import generate_odd_multipliers, mix64

NUM_BUCKETS = 256
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

_SUFFIX_BITS = 56
_BUCKET_STARTS = np.arange(NUM_BUCKETS, dtype=np.uint64) << _SUFFIX_BITS
_BAND_MULTIPLIERS = generate_odd_multipliers(NUM_BUCKETS, seed=2)
# How many standard errors below the threshold an estimate must be to prune a pair unverified.
_ERROR_MARGIN = 5


def compute_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a sorted set of hashes."""
    bucket_offsets = np.searchsorted(shingles, _BUCKET_STARTS)
    is_nonempty = bucket_offsets < np.append(bucket_offsets[1:], len(shingles))
    # A float64 holds 53 bits exactly, so frexp gives both the leading zero count and the mantissa.
    min_hashes = (
        shingles[bucket_offsets[is_nonempty]] - _BUCKET_STARTS[is_nonempty]
    ) >> (_SUFFIX_BITS - 53) | np.uint64(1)
    fractions, bit_lengths = np.frexp(min_hashes.astype(np.float64))
    mantissas = np.ldexp(2 * fractions - 1, MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(NUM_BUCKETS, REGISTER_DTYPE)
    registers[is_nonempty] = (54 - bit_lengths) << MANTISSA_BITS | mantissas
    return registers


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the widest LSH band whose false negative rate at ``similarity`` is within the limit."""
    widths = range(1, NUM_BUCKETS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - similarity**w) ** (NUM_BUCKETS // w) <= max_miss_rate
        ),
        default=1,
    )


def compute_band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Hash every band of ``width`` registers in each sketch."""
    num_registers = NUM_BUCKETS // width * width
    terms = _densify(sketches)[:, :num_registers] * _BAND_MULTIPLIERS[:num_registers]
    return mix64(
        terms.reshape(len(sketches), num_registers // width, width).sum(axis=2)
    ).view(np.int64)


def estimate_jaccard(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's estimated Jaccard similarity and the number of buckets used.

    Different hashes with the same leading zero count share a mantissa with probability 1/1,024.
    The buckets where only the zero counts match are used to correct for these collisions.
    """
    num_nonempty = np.count_nonzero(a | b, axis=-1)
    diff_bits = a ^ b
    num_equal = num_nonempty - np.count_nonzero(diff_bits, axis=-1)
    only_mantissa_differs = (diff_bits != 0) & (diff_bits < 1 << MANTISSA_BITS)
    expected_collisions = np.count_nonzero(only_mantissa_differs, axis=-1) / (
        (1 << MANTISSA_BITS) - 1
    )
    return (num_equal - expected_collisions) / np.maximum(num_nonempty, 1), num_nonempty


def may_reach_threshold(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Return False where the estimate is below the threshold by more than the error margin."""
    estimate, num_nonempty = estimate_jaccard(a, b)
    std_error = np.sqrt(threshold * (1 - threshold) / np.maximum(num_nonempty, 1))
    return estimate >= threshold - _ERROR_MARGIN * std_error


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed probe sequence.

    Otherwise all short texts would collide on their empty bands (Shrivastava, ICML 2017).
    """
    probe_order = np.argsort(
        generate_odd_multipliers(NUM_BUCKETS**2, seed=3).reshape(
            NUM_BUCKETS, NUM_BUCKETS
        ),
        axis=0,
    )
    dense = sketches.copy()
    rows, buckets = np.nonzero(sketches == 0)
    for probe in probe_order:
        fill_values = sketches[rows, probe[buckets]]
        dense[rows, buckets] = fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense
