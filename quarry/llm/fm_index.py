"""A compressed full-text index over sequences of numbers, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, longest: int) -> np.ndarray:
    """Starts of all suffixes in order, given that no two agree in more than
    ``longest`` symbols, by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[: len(rank) - step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1]
        step *= 2
        if step > longest or rank.max() == len(rank) - 1:
            return np.argsort(rank, kind="stable")


class WaveletTree:
    """Counts of a symbol in any prefix, from one packed bit row per level."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels, self.bits, self.ranks, self.zeros = levels, [], [], []
        for level in reversed(range(levels)):
            bit = (symbols >> level & 1).astype(np.uint8)
            packed = np.packbits(np.append(bit, np.zeros(64 - len(bit) % 64, np.uint8)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.ranks.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)]).astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def _ones(self, level: int, end: np.ndarray) -> np.ndarray:
        word, low = end >> 6, (end & 63).astype(np.uint64)
        inside = self.bits[level][word] & ((np.uint64(1) << low) - np.uint64(1))
        return self.ranks[level][word] + np.bitwise_count(inside)

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(end)
        for k in range(self.levels):
            one = (symbol >> (self.levels - 1 - k) & 1).astype(bool)
            s, e = self._ones(k, start), self._ones(k, end)
            start, end = np.where(one, self.zeros[k] + s, start - s), np.where(one, self.zeros[k] + e, end - e)
        return end - start


class FmIndex:
    """Finds all places where a run of symbols occurs, by backward search."""

    def __init__(self, text: np.ndarray, longest: int):
        """``text`` holds numbers from 0 up; see :func:`suffix_order`."""
        self.places = suffix_order(text, longest)
        self.tree = WaveletTree(text[self.places - 1], max(int(text.max()).bit_length(), 1))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def search(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges in ``places`` of the suffixes that start with each row."""
        low, high = np.zeros(len(runs), np.int64), np.full(len(runs), len(self.places))
        for symbol in runs.T[::-1]:
            low = self.first[symbol] + self.tree.count(symbol, low)
            high = self.first[symbol] + self.tree.count(symbol, high)
        return low, high
