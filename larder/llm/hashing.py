"""64-bit word and n-gram hashing on NumPy arrays."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned 64-bit values."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine per-symbol hashes into one hash for each n-gram of ``ngram_size`` symbols."""
    width = 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        combined = mix64(hashes[:-step])
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
