"""Sets of word shingles as sorted 64-bit hashes, and their min-max signatures."""

from __future__ import annotations

import numpy as np
import xxhash

SIZE = 5
#: Hash functions, each of which gives a least and a greatest value.
FUNCTIONS = 64
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, size: int = SIZE) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, A-Z in lower case, words
    being what ASCII white space separates. Fewer words are one run; a text
    without words has none."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.array([], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(31))) * _ODD + each[k : k + n]
    return np.unique(out ^ (out >> np.uint64(29)))


def _functions(n: int = FUNCTIONS) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(0, 1 << 32, (n, 1), np.uint32), rng.integers(0, 1 << 31, (n, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def min_max_signature(shingles: np.ndarray, step: int = 4096) -> np.ndarray:
    """The least and greatest value of each hash function over a set, side by
    side. Each agrees between two sets with the chance of their similarity."""
    add, times = _functions()
    least = np.full(len(add), 0xFFFFFFFF, np.uint32)
    most = np.zeros(len(add), np.uint32)
    for k in range(0, len(shingles), step):
        x = ((shingles[k : k + step] >> np.uint64(32)).astype(np.uint32)[None] ^ add) * times
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        np.minimum(least, x.min(axis=1), out=least)
        np.maximum(most, x.max(axis=1), out=most)
    return np.column_stack([least, most]).ravel()
