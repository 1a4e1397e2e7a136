"""Vectorized integer hashing that is deterministic across machines and runs."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudorandom odd multipliers from a seed."""
    return mix64(np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(
        1
    )
