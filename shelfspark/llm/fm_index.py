"""An FM-index over a sequence of word ids, in numpy.

The index answers "where does this phrase occur" for many phrases at once:
backward search narrows a range of sorted suffixes word by word through the
ranks of a wavelet matrix, and occurrences are located by walking back to the
next sampled suffix position.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(ids: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order (prefix doubling)."""
    n = len(ids)
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64) + 1
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:]
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ranked = np.empty(n, np.int64)
        ranked[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0))) + 1
        if ranked[order[-1]] == n:
            return order
        rank, width = ranked, 2 * width


class FMIndex:
    """Index of a sequence of ids from 0 to `top`; 0 separates texts and occurs in no phrase."""

    def __init__(self, ids: np.ndarray, top: int):
        # An end mark of its own below all ids makes every suffix distinct.
        ids, top = np.append(ids + 1, 0), top + 1
        order = suffix_array(ids)
        before = ids[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(ids, minlength=top + 1))))
        self.levels = []
        for bit in reversed(range(int(top).bit_length())):
            ones = (before >> bit) & 1
            self.levels.append((bit, len(ids) - int(ones.sum()), np.concatenate(([0], np.cumsum(ones)))))
            before = np.concatenate((before[ones == 0], before[ones == 1]))
        sampled = order % SAMPLE_EVERY == 0
        self.sampled = sampled
        self.nth = np.cumsum(sampled) - 1
        self.positions = order[sampled]

    def rank(self, word: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each word stands before a suffix among the first `upto` suffixes."""
        start = np.zeros_like(upto)
        for bit, zeros, ones in self.levels:
            one = ((word >> bit) & 1).astype(bool)
            upto = np.where(one, zeros + ones[upto], upto - ones[upto])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return upto - start

    def back(self, row: np.ndarray) -> np.ndarray:
        """From each suffix to the one that starts a word earlier."""
        word, at, start = np.zeros_like(row), row, np.zeros_like(row)
        for bit, zeros, ones in self.levels:
            one = ones[at + 1] > ones[at]
            word = np.where(one, word | (1 << bit), word)
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return self.first[word] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find phrases of one length (a row each): phrase numbers and start positions of all occurrences."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled))
        for j in reversed(range(phrases.shape[1])):
            word = phrases[alive, j] + 1
            low = self.first[word] + self.rank(word, low)
            high = self.first[word] + self.rank(word, high)
            found = high > low
            alive, low, high = alive[found], low[found], high[found]
        times = high - low
        rows = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        return np.repeat(alive, times), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Start position of each suffix."""
        out, steps, todo, at = np.zeros(len(rows), np.int64), 0, np.arange(len(rows)), rows
        while len(todo):
            here = self.sampled[at]
            out[todo[here]] = self.positions[self.nth[at[here]]] + steps
            todo, at = todo[~here], self.back(at[~here])
            steps += 1
        return out
