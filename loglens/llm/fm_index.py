"""An FM-index over integer sequences: backward search on a wavelet matrix, vectorised over many patterns."""

from __future__ import annotations

import numpy as np


class BitRank:
    """Bits packed eight to a byte, with the ones before each block of 64 counted."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(64 + -len(bits) % 64, bool)], bitorder="little").view(np.uint64)
        self.words = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]].astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Ones among the first ``end`` bits."""
        block, rest = end >> 6, (end & 63).astype(np.uint64)
        return self.before[block] + np.bitwise_count(self.words[block] & ((np.uint64(1) << rest) - np.uint64(1)))


class FMIndex:
    """Finds where patterns of up to ``depth`` symbols of ``text`` stand in it (integers above 0; 0 ends a sequence)."""

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        self.text = text
        self.suffixes = self._sorted_suffixes(text, depth)
        self.place = np.empty(n, np.int64)  # of each suffix in their order
        self.place[self.suffixes] = np.arange(n)
        last = text[self.suffixes - 1]  # the symbol before each suffix
        self.first = np.r_[0, np.cumsum(np.bincount(text))]  # suffixes that start with a smaller symbol
        self.levels: list[tuple[BitRank, int]] = []
        for shift in reversed(range(max(1, int(text.max(initial=0)).bit_length()))):
            bits = (last >> shift) & 1 > 0
            self.levels.append((BitRank(bits), n - int(bits.sum())))
            last = np.r_[last[~bits], last[bits]]
        symbols = np.arange(len(self.first) - 1)
        self.shift = self.first[:-1] - self._descend(symbols, np.zeros_like(symbols))[0]  # from the last level to suffixes

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Suffixes in order of their first ``depth`` symbols (at least), by comparing ranks of ever longer pieces."""
        rank, length, n = text.astype(np.int64), 1, len(text)
        while True:
            bits = (int(rank.max(initial=0)) + 1).bit_length()
            pieces = max(2, 63 // bits)  # as many as fit in a number
            key = rank + 1
            for k in range(1, pieces):
                key <<= bits
                key[: max(0, n - k * length)] += rank[k * length :] + 1
            order = np.argsort(key)
            length *= pieces
            if length >= depth:
                return order
            sorted_keys = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[0, sorted_keys[1:] != sorted_keys[:-1]])

    def _descend(self, symbol: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """Where places lead to on the last level, each on the way of its symbol."""
        for level, (bits, zeros) in enumerate(self.levels):
            one = (symbol >> (len(self.levels) - 1 - level)) & 1 > 0
            counts = [bits.ones(place) for place in places]
            places = [np.where(one, zeros + ones, place - ones) for place, ones in zip(places, counts)]
        return list(places)

    def find(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with the ``length`` symbols of the text from each start on."""
        symbol = self.text[starts + length - 1]
        low, high = self.first[symbol], self.first[symbol + 1]
        left = np.arange(len(starts))
        own = self.place[starts]
        found_low, found_high = own.copy(), own + 1
        for k in range(length - 2, -1, -1):
            # The patterns stand in the text, so a range of one suffix can only lead to the pattern's own.
            several = high - low > 1
            left, low, high = left[several], low[several], high[several]
            symbol = self.text[starts[left] + k]
            low, high = (self.shift[symbol] + place for place in self._descend(symbol, low, high))
        found_low[left], found_high[left] = low, high
        return found_low, found_high
