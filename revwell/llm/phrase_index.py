"""FM-index of word sequences: finds all places of many phrases at once by backward search."""

from __future__ import annotations

import numpy as np

#: Every position divisible by this is kept; others are reached from one by stepping back.
SAMPLED = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, for symbols that end with a unique one.

    Suffixes equal in their first ``reach`` symbols are told apart by the order
    of what follows these, which doubles the reach each time.
    """
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(len(order), np.int64)
    at, slots, key, reach = order, np.arange(len(order)), symbols[order], 0
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order
        reach = 2 * reach or 1
        at = order[slots]
        key = rank[at] * len(order) + rank[at + reach]
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[slots] = at


class PhraseIndex:
    """Index of ``symbols``: positive numbers in runs that each end with a 0."""

    def __init__(self, symbols: np.ndarray):
        ends = symbols == 0
        # each end is a symbol of its own, so that no comparison of suffixes runs past it
        order = suffix_order(np.where(ends, np.cumsum(ends), symbols.astype(np.int64) + len(symbols)))
        self.before = symbols[order - 1]
        marked = (order % SAMPLED == 0) | (self.before == 0)
        self.marked, self.place_of_mark, self.positions = marked, np.cumsum(marked) - 1, order[marked]
        self.size, largest = len(symbols), int(symbols.max(initial=0))
        self.levels, level = [], self.before
        for bit in reversed(range(max(1, largest.bit_length()))):
            ones = (level >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~ones)).astype(np.int32)))
            level = np.concatenate([level[~ones], level[ones]])
        smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=largest + 1)))[:-1]
        every = np.arange(largest + 1)
        self.shift = smaller - self._descend(every, np.zeros(largest + 1, np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the first ``row`` entries of ``before`` end up among equal symbols on the wavelet tree's last level."""
        for bit, zeros in self.levels:
            left = zeros[row]
            row = np.where(symbol >> bit & 1, zeros[-1] + row - left, left)
        return row

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of the suffixes in ``row`` once ``symbol`` stands before them."""
        return self.shift[symbol] + self._descend(symbol, row)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row in ``phrases``, start position) of all their occurrences; all have the same number of symbols."""
        which = np.flatnonzero((phrases < len(self.shift)).all(1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            low, high = self.step(symbol, low), self.step(symbol, high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: steps back to a sampled one, and adds the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(far := np.flatnonzero(~self.marked[rows])):
            rows[far] = self.step(self.before[rows[far]], rows[far])
            steps[far] += 1
        return self.positions[self.place_of_mark[rows]] + steps
