"""Hashing the words of a text inside Python tasks, one NumPy array per document."""

from __future__ import annotations

import numpy as np
import xxhash

_SEED = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX1
    values = (values ^ (values >> np.uint64(27))) * _MIX2
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def joined(*parts: np.ndarray) -> np.ndarray:
    """One hash for each row of aligned hash arrays; the order of the parts matters."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = mixed(total + part + _SEED)
    return total


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, with A-Z in lower case.

    A text with fewer words has its whole sequence as one shingle, and none without words.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower().split())
    if not len(words):
        return words
    size = min(size, len(words))
    return np.unique(joined(*[words[i : len(words) - size + 1 + i] for i in range(size)]))
