"""Words, word windows and their 64-bit hashes for whole Arrow batches.

Texts are handled as one byte buffer with row offsets, so numpy does the work
of every row of a batch at once. A word is a run of bytes that are not blank;
blanks are ASCII, so UTF-8 letters are never cut. The hash of a byte run is a
polynomial in a random code per byte, read from one running sum: the hash of
any run, such as a word's first four bytes, costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
"""Texts are taken in runs of about this many bytes, which bounds memory."""

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

NOT_LETTERS = np.ones(256, bool)
"""Everything but A-Z, a-z and the bytes of non-ASCII characters."""
NOT_LETTERS[np.r_[65:91, 97:123, 128:256]] = False

_BASE = 0x9E3779B97F4A7C17 | 3


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[65:91] = _CODES[97:123]
_PLACES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            both.append(np.multiply.accumulate(values))
        _powers = (both[0], both[1])
    return _powers


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)``; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


@dataclass
class Words:
    """The words of a run of texts: ``bounds[r]:bounds[r + 1]`` are those of row ``r``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``prefix`` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        inverse = _powers_to(len(self.sums))[1]
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])


def find_words(data: np.ndarray, offsets: np.ndarray, fold: bool = False,
               blank: np.ndarray = WHITE_SPACE) -> Words:
    """Words of each row; ``fold`` hashes A-Z as a-z."""
    n = len(data)
    inside = ~blank[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    codes = (_FOLDED_CODES if fold else _CODES)[data]
    codes *= _powers_to(n + 1)[0][:n]
    np.cumsum(codes, out=sums[1:])
    return Words(starts, ends, np.searchsorted(starts, offsets), sums)


def windows(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first word of each.

    With ``short``, a row with some words but fewer than ``size`` gives one
    window of all its words.
    """
    hashes = words.hashes()
    n = len(hashes)
    place = np.arange(n)
    left = np.repeat(words.bounds[1:], words.counts) - place
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        part = hashes[k:] * _PLACES[k]
        total[:n - k] += np.where(left[:n - k] > k, part, np.uint64(0))
    keep = left >= size
    if short:
        first = np.zeros(n, bool)
        first[words.bounds[:-1][words.counts > 0]] = True
        keep |= first & (left < size)
    at = np.flatnonzero(keep)
    return mix(total[at]), at
