"""A compressed FM-index over sequences of numbers, searched for many patterns at once.

The Burrows-Wheeler transform of the sequence is kept as a wavelet matrix:
one packed bit vector per bit of a symbol.  A backward-search step narrows
the suffix range of every pattern by one more symbol on its left.
"""

from __future__ import annotations

import numpy as np

_BITS = np.uint64(63)


class BitVector:
    """Packed bits that count the ones before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)].astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at.astype(np.uint64) & _BITS)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Index of ``text``: numbers below ``symbols``, searched for patterns of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, symbols: int, depth: int):
        self.suffixes = sort_suffixes(text, depth)
        column = text[self.suffixes - 1]
        self.below = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bits = (column >> shift) & 1
            self.levels.append((shift, BitVector(bits), int(len(bits) - bits.sum())))
            column = np.r_[column[bits == 0], column[bits == 1]]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after putting ``symbol`` before each pattern; empty when it doesn't occur."""
        a, b, start = low, high, np.zeros_like(low)
        for shift, bits, zeros in self.levels:
            one = ((symbol >> shift) & 1).astype(bool)
            x, y, z = bits.ones(a), bits.ones(b), bits.ones(start)
            a, b, start = (np.where(one, zeros + c, at - c) for c, at in ((x, a), (y, b), (z, start)))
        return self.below[symbol] + a - start, self.below[symbol] + b - start


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of the circular ``text`` in the order of their first ``depth`` symbols, by doubling."""
    rank, length = text.astype(np.uint64), 1
    order = np.argsort(rank, kind="stable")
    while True:
        if length >= depth:
            return order
        key = (rank << np.uint64(32)) | np.roll(rank, -length)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.empty(len(text), np.uint64)
        new[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        rank, length = new, 2 * length


class RangeMinimum:
    """The smallest value in any range of an array, from minima over powers of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 ** len(self.rows) <= len(values):
            last, half = self.rows[-1], 2 ** (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-half], last[half:]))
        self.offsets = np.cumsum([0, *map(len, self.rows)])
        self.flat = np.concatenate(self.rows)
        self.rows = []

    def get(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minimum over [low, high); ranges must not be empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        start = self.offsets[level]
        return np.minimum(self.flat[start + low], self.flat[start + high - (1 << level)])
