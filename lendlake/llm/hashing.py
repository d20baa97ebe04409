"""64-bit hashes of words and n-grams, as NumPy arrays."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def hash_items(items: Sequence[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each item."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    mixed = first * _GOLDEN_RATIO
    mixed += second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_ngrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram at the given ascending offsets within each full sliding window."""
    count = max(len(word_hashes) - offsets[-1], 0)
    hashes = word_hashes[offsets[0] :][:count]
    for offset in offsets[1:]:
        hashes = combine_hashes(hashes, word_hashes[offset:][:count])
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than `np.unique` on short arrays."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
