"""A full-text index over sequences of word numbers: backward search, ranks in a wavelet matrix, sampled positions."""

from __future__ import annotations

import numpy as np

#: Every so many positions, and at the start of each run, the index keeps the text position.
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions sorted by the text that starts there.  Each 0 ends a run and sorts by its position, before all else."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
    step = 1
    while True:
        later = np.full(len(rank), -1, np.int64)
        later[:-step] = rank[step:]
        key = rank * (int(rank.max(initial=0)) + 2) + later + 1
        order = np.argsort(key, kind="stable")
        new = np.ones(len(key), np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new) - 1
        if new.all() or step * 2 >= len(rank):
            return order
        step *= 2


class FmIndex:
    """Finds runs of symbols in ``symbols``, an array of numbers from 1 on in which a 0 ends each run."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.before[order == 0] = 0
        counts = np.bincount(symbols)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        run_start = np.zeros(len(symbols), bool)
        run_start[0] = True
        run_start[1:] = symbols[:-1] == 0
        self.sampled = run_start[order] | (order % SAMPLE_EVERY == 0)
        self.position = np.where(self.sampled, order, -1)

        self.levels = []
        level, top = self.before, max(int(symbols.max(initial=0)).bit_length(), 1)
        for shift in range(top - 1, -1, -1):
            bit = (level >> shift) & 1
            self.levels.append((shift, np.concatenate([[0], np.cumsum(bit)]), len(bit) - int(bit.sum())))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        self.begin = self._down(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ones, zeros in self.levels:
            up = ones[at]
            at = np.where((symbol >> shift) & 1, zeros + up, at - up)
        return at

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The row of the suffix one symbol earlier, for a row or the edge of a range of rows."""
        return self.smaller[symbol] + self._down(symbol, at) - self.begin[symbol]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases (rows padded with 0): phrase numbers and positions."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        known = (phrases < len(self.begin)).all(axis=1)
        high[~known] = 0
        for back in range(int(lengths.max(initial=0))):
            active = np.flatnonzero((lengths > back) & (low < high))
            symbol = phrases[active, lengths[active] - 1 - back]
            low[active], high[active] = self._step(symbol, low[active]), self._step(symbol, high[active])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        steps = np.zeros(len(row), np.int64)
        walking = np.flatnonzero(~self.sampled[row])
        while len(walking):
            at = row[walking]
            row[walking] = self._step(self.before[at], at)
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return phrase, self.position[row] + steps
