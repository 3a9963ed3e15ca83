"""A compressed full-text index over word numbers: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector with counts of ones before any position, in 1.5 bits a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, position: np.ndarray) -> np.ndarray:
        word = position >> 6
        below = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Finds where runs of up to ``depth`` symbols occur in a sequence of numbers from 0 to ``symbols`` - 1.

    Suffixes are sorted by their first ``depth`` symbols, which is all that searches of that length look at.
    """

    def __init__(self, sequence: np.ndarray, symbols: int, depth: int):
        rank, reach = sequence.astype(np.int64), 1
        while reach < depth:
            following = np.concatenate([rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64)])
            rank = np.unique(rank * (following.max(initial=0) + 1) + following, return_inverse=True)[1]
            reach *= 2
        self.places = np.argsort(rank, kind="stable")
        last = sequence[self.places - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=symbols))])
        self.levels = []
        for level in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bit = (last >> level & 1).astype(bool)
            self.levels.append((level, Bits(bit)))
            last = np.concatenate([last[~bit], last[bit]])
        self.starts = self._down(np.arange(symbols), np.zeros(symbols, np.int64))

    def _down(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(position)
            position = np.where(symbol >> level & 1, bits.zeros + ones, position - ones)
        return position

    def search(self, patterns: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Range of ``places`` that start with each row of ``patterns``.

        A pattern is given up, with an empty range, once fewer than ``least`` places are left.
        """
        symbol = patterns[:, -1]
        low, high = self.first[symbol], self.first[symbol + 1]
        for column in reversed(range(patterns.shape[1] - 1)):
            going = np.flatnonzero(high - low >= least)
            symbol = patterns[going, column]
            base = self.first[symbol] - self.starts[symbol]
            new_low, new_high = base + self._down(symbol, low[going]), base + self._down(symbol, high[going])
            low, high = np.zeros_like(low), np.zeros_like(high)
            low[going], high[going] = new_low, new_high
        given_up = high - low < least
        return np.where(given_up, 0, low), np.where(given_up, 0, high)
