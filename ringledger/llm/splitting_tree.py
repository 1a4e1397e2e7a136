"""Assign blocks from multiple sources to shards uniformly at random, without a shuffle.

The shard range is halved recursively, and the first half's block count per source is drawn from the
multivariate hypergeometric distribution, which keeps every quota exact (Sanders et al., "Efficient
Parallel Random Sampling"). Each tree node has its own seed, so shards are computed independently.
"""

import numpy as np

from ringledger.llm.hashing import mix64

MAX_BLOCKS = 10**9 - 1
_FEISTEL_ROUNDS = 4


def compute_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all preceding shards and to this shard."""
    total = int(quotas.sum())
    low = 0
    high = num_shards
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


def get_shard_blocks(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's source and block indices. Each block belongs to exactly one shard."""
    offsets, counts = compute_shard_quotas(quotas, num_shards, shard, seed)
    sources = np.repeat(np.arange(len(quotas)), counts)
    indices = (
        np.arange(len(sources)) + (offsets - (np.cumsum(counts) - counts))[sources]
    )
    keys = mix64(sources.astype(np.uint64) + np.uint64(seed << 32))
    return sources, _permute(indices, quotas[sources], keys)


def _permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` defined by its key.

    Uses cycle walking: a Feistel network over the next power of four is applied repeatedly until
    the value is in range.
    """
    half_widths = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = values[pending] >> half_width
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = mix64(
                right + keys[pending] + np.uint64((round_index + 1) << 48)
            )
            left, right = right, left ^ (round_hash & mask)
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
