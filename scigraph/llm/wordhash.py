"""64-bit hashes of words and word sequences, computed in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of ``x`` evenly; equal inputs stay equal, others stay apart."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words; empty if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:count].copy()
    for i in range(1, n):
        out = out * _STEP + hashes[i:i + count]
    return mixed(out)


def joined_hashes(hashes: np.ndarray, apart: int) -> np.ndarray:
    """Hashes of longer runs of words, each made of two shorter ones that start ``apart`` words apart."""
    count = max(len(hashes) - apart, 0)
    return mixed(hashes[:count] * _STEP + hashes[apart:apart + count])
