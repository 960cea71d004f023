"""Words of a column of texts as numpy arrays, without a Python object per word.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; in UTF-8 this is the same as a run of such characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are handled in pieces of about this many bytes, which bounds the memory of a task.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NO_LETTER = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        steps = [np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.cumprod(s) for s in steps)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]`` of 64-bit values; equal spans hash alike."""
    up, down = _base_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of successive spans of bytes, found stretch by stretch: a very long text takes no more memory."""
    found, a = [np.zeros(0, np.uint64)], 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + CHUNK_BYTES, "right")))
        low = starts[a]
        found.append(span_hashes(BYTE_VALUES[data[low:ends[b - 1]]], starts[a:b] - low, ends[a:b] - low))
        a = b
    return np.concatenate(found)


@dataclass
class Words:
    """The words of consecutive texts: word i is ``data[starts[i]:ends[i]]``, and the
    words of text k are those from ``first[k]`` up to ``first[k + 1]``."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return byte_span_hashes(self.data, self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def only(self, which: np.ndarray) -> Words:
        """The same texts with only some of their words, given as a mask."""
        before = np.concatenate([[0], np.cumsum(which)])
        return Words(self.row, self.data, self.offsets, self.starts[which], self.ends[which], before[self.first])

    def window_starts(self, size: int) -> np.ndarray:
        """The words at which a window of ``size`` words of one text starts."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.flatnonzero(np.arange(len(self.starts)) + size <= last)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the offsets of the texts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut texts into runs of about CHUNK_BYTES: the first text's number, the bytes, the offsets."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(column: pa.Array, lower: bool = False, letters_only: bool = False, outside: np.ndarray | None = None) -> Iterator[Words]:
    """The words of a column of texts; ``lower`` turns A-Z into a-z first.

    With ``letters_only``, ASCII characters other than letters and digits end a word too.
    ``outside`` instead says for each of the 256 bytes whether it ends a word.
    """
    outside = outside if outside is not None else _NO_LETTER if letters_only else _SPACE
    for row, data, offsets in chunks(*text_bytes(column)):
        data = _LOWER[data] if lower else data
        inside = ~outside[data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(offsets))
        begin[offsets[full]] = inside[offsets[full]]
        end[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        yield Words(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def joined_words_digest(text: str) -> Column:
    """SHA-256, in hex, of a text's words joined by one space; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.trim(spaced), 256)
