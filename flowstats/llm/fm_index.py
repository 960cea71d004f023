"""A compressed full-text index over sequences of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletTree:
    """Symbols as one bit string per binary digit, each level ordered by the digits above it."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels: list[tuple[int, int, BitRanks]] = []
        for digit in reversed(range(digits)):
            bits = (symbols >> digit) & 1
            zeros = len(bits) - int(bits.sum())
            self.levels.append((digit, zeros, BitRanks(bits)))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def place(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Follow places down to the leaves: at a symbol's leaf they count its occurrences."""
        for digit, zeros, bits in self.levels:
            ones = bits.ones(place)
            place = np.where((symbol >> digit) & 1, zeros + ones, place - ones)
        return place


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, by doubling the compared length; a shorter one comes first."""
    rank, step = symbols.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 2)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step = min(2 * step, len(rank) - 1)


class FMIndex:
    """Holds the Burrows-Wheeler transform of ``text`` in a wavelet tree.

    ``text`` is an array of 64-bit values; zeros separate passages and never
    match.  Neither the text nor its suffix array is kept.
    """

    def __init__(self, text: np.ndarray):
        self.alphabet, symbols = np.unique(np.append(text, np.uint64(0)), return_inverse=True)
        before = np.roll(symbols, 1)[suffix_order(symbols)]
        self.size = len(symbols)
        self.tree = WaveletTree(before, max(1, int(len(self.alphabet) - 1).bit_length()))
        numbers = np.arange(len(self.alphabet))
        smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))[:-1]])
        self.shift = smaller - self.tree.place(numbers, np.zeros_like(numbers))

    def symbols(self, text: np.ndarray) -> np.ndarray:
        """The index's numbers for values; -1 for those it does not hold and for separators."""
        place = np.minimum(np.searchsorted(self.alphabet, text), len(self.alphabet) - 1)
        return np.where((self.alphabet[place] == text) & (text != 0), place, -1)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the suffix ranges after putting ``symbol`` in front."""
        ends = self.tree.place(np.tile(symbol, 2), np.concatenate([low, high])) + np.tile(self.shift[symbol], 2)
        return ends[:len(symbol)], ends[len(symbol):]

    def long_matches(self, text: np.ndarray, begin: np.ndarray, end: np.ndarray,
                     least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intervals of ``least`` or more values that occur in the index.

        Texts are ``text[begin:end]``.  For a right end, backward search gives
        the matching statistic: how far to the left the text still occurs.
        Returns the text's number, the start and the end of intervals whose
        union covers every matching window of ``least`` values.
        """
        symbols = self.symbols(text)
        lane = np.flatnonzero(end - begin >= least)
        right, left = end[lane].copy(), end[lane].copy()
        low, high = np.zeros(len(lane), np.int64), np.full(len(lane), self.size)
        found = []
        while len(lane):
            first = begin[lane]
            symbol = np.where(left > first, symbols[left - 1], -1)
            new_low, new_high = self.extend(np.maximum(symbol, 0), low, high)
            on = (symbol >= 0) & (new_low < new_high)
            low, high, left = np.where(on, new_low, low), np.where(on, new_high, high), left - on
            stop = np.flatnonzero(~on)
            if len(stop):
                long = right[stop] - left[stop] >= least
                hit = stop[long]
                found.append(np.stack([lane[hit], left[hit], right[hit]]))
                # The next window starts before this match, or ends before its end or before an unknown value.
                unknown = symbol[stop] < 0
                right[stop] = np.where(unknown, left[stop] - 1,
                                       np.where(long, left[stop] + least - 1, right[stop] - 1))
                left[stop], low[stop], high[stop] = right[stop], 0, self.size
                going = np.ones(len(lane), bool)
                going[stop] = right[stop] - first[stop] >= least
                lane, left, right, low, high = (x[going] for x in (lane, left, right, low, high))
        return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 3
