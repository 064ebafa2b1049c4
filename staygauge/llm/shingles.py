"""Word shingle (n-gram) hashing, for use on executors."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays element-wise into order-sensitive hashes."""
    hashes = np.zeros_like(arrays[0])
    for array in arrays:
        hashes += array
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def shifted_slices(values: np.ndarray, size: int) -> list[np.ndarray]:
    """Return ``size`` slices, where slice ``i`` holds element ``i`` of every sliding window."""
    n_windows = max(len(values) - size + 1, 0)
    return [values[offset : offset + n_windows] for offset in range(size)]


def shingle_hashes(words: Sequence[bytes], size: int) -> np.ndarray:
    """Return an int64 hash of each ``size``-word shingle, in order; empty if too few words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return combine_hashes(shifted_slices(word_hashes, size)).view(np.int64)
