"""Words of a text and hashes of runs of words, as numpy arrays."""

from __future__ import annotations

import numpy as np

#: Odd 64-bit factor that separates the places of words inside a run.
PLACE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    from xxhash import xxh3_64_intdigest
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def scrambled(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """The same numbers in another pseudo-random order for every ``seed``; one to one."""
    values = (values ^ np.uint64((seed + 1) * PLACE & MASK)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values * np.uint64(0x94D049BB133111EB)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words, in text order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(PLACE)
        total += hashes[k:k + n]
    return scrambled(total)
