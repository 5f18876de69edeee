"""Vectorised word splitting and hashing over raw UTF-8 bytes.

A word is a maximal run of bytes other than space and 0x09-0x0D.  UTF-8
never uses those bytes inside a longer character, so bytes give the same
words as characters do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = 0x9E3779B97F4A7C1B
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_MIX2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)
_LETTERS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: A number for every byte, white space included.
BYTES = _LETTERS.copy()
_LETTERS[_SPACES] = 0
_LOWERED = _LETTERS.copy()
_LOWERED[65:91] = _LETTERS[97:123]
_POWERS = np.ones(1, np.uint64)
_INVERSE = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number modulo 2**64, and their inverses."""
    global _POWERS, _INVERSE
    if len(_POWERS) < n:
        size = 1 << max(16, (n - 1).bit_length())
        with np.errstate(over="ignore"):
            _POWERS = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _STEP, np.uint64)], dtype=np.uint64)
            back = np.uint64(pow(_STEP, -1, 2**64))
            _INVERSE = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, back, np.uint64)], dtype=np.uint64)
    return _POWERS[:n], _INVERSE


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> _SHIFT)) * _MIX
    h = (h ^ (h >> _SHIFT)) * _MIX2
    return h ^ (h >> _SHIFT)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``data``."""
    inside = np.empty(len(data) + 2, np.int8)
    inside[0] = inside[-1] = 0
    np.logical_not(_SPACES[data], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word; with ``lower``, A-Z count as a-z."""
    return run_hashes(data, starts, _LOWERED if lower else _LETTERS)


def run_hashes(data: np.ndarray, starts: np.ndarray, numbers: np.ndarray = BYTES) -> np.ndarray:
    """A 64-bit hash per run of bytes, each up to the next start; ``numbers`` holds one for every byte."""
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverse = _powers(len(data))
    sums = np.add.reduceat(numbers[data] * powers, starts)
    return mix(sums * inverse[starts])


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of n consecutive words; all words as one run if there are fewer."""
    if not len(words):
        return words
    width = min(n, len(words))
    factors = _powers(n + 2)[0]
    out = np.full(len(words) - width + 1, np.uint64(width), np.uint64)
    for i in range(width):
        out += words[i : len(words) - width + 1 + i] * factors[i + 1]
    return mix(out)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each span [start, end) of words, which may overlap."""
    powers, inverse = _powers(len(words))
    sums = np.r_[np.uint64(0), np.cumsum(words * powers, dtype=np.uint64)]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def byte_views(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray | None]:
    """The bytes of each string of an Arrow column, without copying; None for null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for i, valid in enumerate(column.is_valid().to_numpy(zero_copy_only=False)):
        yield data[ends[i] : ends[i + 1]] if valid else None
