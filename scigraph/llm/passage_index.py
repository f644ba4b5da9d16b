"""A compressed full-text index over sequences of numbered words.

The Burrows-Wheeler transform of all sequences is stored in a wavelet matrix:
one bit vector per bit of the word numbers, with a running count for every 64
bits.  Backward search counts how often a pattern occurs by reading it from its
last word to its first; many patterns are searched at once.

Suffixes are sorted by their first 64 words only, which is enough for patterns
of up to 64 words.
"""

from __future__ import annotations

import numpy as np

DEPTH = 64


class _Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class PassageIndex:
    """Counts occurrences of patterns in ``text``, an array of word numbers from 1 up; 0 separates sequences."""

    def __init__(self, text: np.ndarray):
        order = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
        size, step = len(text), 1
        while step < DEPTH:
            later = np.zeros(size, dtype=np.int64)
            later[:size - step] = order[step:]
            values, order = np.unique(order * (size + 2) + later, return_inverse=True)
            order, step = order.astype(np.int64) + 1, 2 * step
            if len(values) == size:
                break
        rows = np.argsort(order, kind="stable")
        symbols = text[rows - 1]  # the word before each suffix
        self.size = size
        self.levels = max(int(text.max(initial=0)).bit_length(), 1)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=2 ** self.levels))])
        self.bits, self.zeros = [], []
        for level in range(self.levels - 1, -1, -1):
            ones = (symbols >> level) & 1
            self.bits.append(_Bits(ones.astype(np.uint8)))
            self.zeros.append(int(size - ones.sum()))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        every = np.arange(2 ** self.levels)
        self.start = self._descend(every, np.zeros(len(every), dtype=np.int64))

    def _descend(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in zip(range(self.levels - 1, -1, -1), self.bits, self.zeros):
            ones = bits.rank(at)
            at = np.where((word >> level) & 1, zeros + ones, at - ones)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of every pattern after putting ``word`` in front of it."""
        both = self._descend(np.concatenate([word, word]), np.concatenate([low, high]))
        base = self.first[word] - self.start[word]
        return base + both[:len(word)], base + both[len(word):]

    def longest_repeated(self, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """For every stretch [start, stop) of ``text`` where its longest ending that occurs at least twice begins."""
        at = stop.copy()
        low, high = np.zeros(len(at), dtype=np.int64), np.full(len(at), self.size, dtype=np.int64)
        live = np.flatnonzero(at > start)
        while len(live):
            low_new, high_new = self.extend(text[at[live] - 1], low[live], high[live])
            more = high_new - low_new > 1
            live = live[more]
            low[live], high[live] = low_new[more], high_new[more]
            at[live] -= 1
            live = live[at[live] > start[live]]
        return at


def repeated_stretches(text: np.ndarray, start: np.ndarray, stop: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Stretches made of repeated windows of ``length`` words: (sequence, first word, end), relative to its start.

    ``text`` holds the sequences [start, stop) with a 0 after each.  From the
    end of a sequence the longest repeated ending is found.  The word before it
    makes any longer ending unique, so the search goes on before the shortest
    unique core at that word.
    """
    index = PassageIndex(text)
    out = []
    which, begin, end = np.arange(len(start)), start.astype(np.int64), stop.astype(np.int64)
    while len(which):
        at = index.longest_repeated(text, begin, end)
        long = end - at >= length
        out += zip(which[long].tolist(), (at - start[which])[long].tolist(), (end - start[which])[long].tolist())
        open_ = at > begin
        which, begin, end, at = which[open_], begin[open_], end[open_], at[open_]
        following = end - 1
        for core in (32, 16, 8, 4, 2, 1):
            tip = np.minimum(at - 1 + core, end)
            unique = index.longest_repeated(text, at - 1, tip) > at - 1
            following = np.where(unique, np.minimum(following, tip - 1), following)
        going = following - begin >= length
        which, begin, end = which[going], begin[going], following[going]
    return out
