"""Word and word-window hashes of texts, as NumPy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    mixed = np.zeros(n, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + n]) * _MIX
        mixed ^= mixed >> _SHIFT
    return mixed
