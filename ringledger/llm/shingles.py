"""Word shingle sets, stored as sorted 64-bit hashes, and exact set similarity checks."""

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column

from ringledger.llm.hashing import generate_odd_multipliers, mix64

SHINGLE_WORDS = 5
_POSITION_MULTIPLIERS = generate_odd_multipliers(SHINGLE_WORDS, seed=1)


def compute_shingles(text: str) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's five-word shingles.

    Only A-Z is lowercased. A text of one to four words yields a single shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.sort(mix64(np.correlate(hashes, _POSITION_MULTIPLIERS[: len(words)])))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def meets_jaccard_threshold[T: (int, np.ndarray, Column)](
    overlap: T, size_sum: T, percent: int
) -> T:
    """Return whether two sets have a Jaccard similarity of at least ``percent`` percent.

    ``overlap`` is the size of their intersection and ``size_sum`` is the sum of their sizes.
    """
    return 100 * overlap >= percent * (size_sum - overlap)


def build_membership_bitsets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitset per set, so the popcount of any pair's AND is their intersection size.

    Only elements found in two or more sets get a bit, which keeps near-duplicates' bitsets small.
    """
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_positions = np.cumsum(is_shared) - 1
    bitsets = np.zeros((len(sets), int(is_shared.sum()) // 64 + 1), np.uint64)
    for bitset, members in zip(
        bitsets, np.split(element_ids, np.cumsum([len(s) for s in sets]))
    ):
        flags = np.zeros(64 * len(bitset), bool)
        flags[bit_positions[members[is_shared[members]]]] = True
        bitset[:] = np.packbits(flags).view(np.uint64)
    return bitsets
