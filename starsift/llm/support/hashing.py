"""Deterministic 64-bit hashing of words and word n-grams, stable across processes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 constants: the golden ratio increment and the two finalizer multipliers.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a uint64 hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a uint64 hash for each n-gram, or an empty array if there are fewer than `n` words."""
    n_grams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:n_grams].copy()
    for offset in range(1, n):
        hashes *= _GOLDEN_RATIO
        hashes += word_hashes[offset : offset + n_grams]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort ascending and deduplicate. Several times faster than `np.unique` on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
