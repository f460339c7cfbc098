"""A full-text index over a sequence of small integers.

The index is the Burrows-Wheeler transform of the sequence in a wavelet matrix.
Backward search narrows the suffixes that start with a phrase, one symbol at a
time from its end, and sampled suffix positions give the places of the hits.
All steps run over arrays of phrases at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    Zeros separate passages: each is smaller than every symbol and than later
    zeros, so no comparison passes one.
    """
    n = len(codes)
    rank = codes.astype(np.int64)
    zeros = np.flatnonzero(rank == 0)
    rank += len(zeros)
    rank[zeros] = np.arange(len(zeros))
    order = np.argsort(rank, kind="stable")
    step = 1
    while True:
        sorted_rank = rank[order]
        new = np.concatenate([[False], sorted_rank[1:] != sorted_rank[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        tied = ~(new & np.append(new[1:], True))
        tied[0] = n > 1 and not new[1]
        if not tied.any():
            return order
        # Only suffixes that still tie with a neighbour are sorted again, inside their own group.
        at = np.flatnonzero(tied)
        behind = order[at] + step
        later = np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        again = np.lexsort((later, rank[order[at]]))
        moved, later = order[at][again], later[again]
        order[at] = moved
        full = rank * np.int64(n + 2)
        full[moved] += later
        rank = full
        step *= 2


class FmIndex:
    def __init__(self, codes: np.ndarray, symbols: int, sample: int = 16):
        """Index ``codes``: integers below ``symbols``, zeros between passages and at the end."""
        order = suffix_order(codes)
        last = codes[order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=symbols))])
        self.levels = []
        rest = last.astype(np.int64)
        for bit in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            zeros = len(rest) - int(before[-1])
            self.levels.append((bit, before, zeros))
            rest = np.concatenate([rest[~ones], rest[ones]])
        self.last = last
        # A passage's first symbol is sampled too: no step leads to the passage before.
        self.sampled = (order % sample == 0) | (last == 0)
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled, dtype=np.int64)])
        self.positions = order[self.sampled]

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first i of the transform."""
        low = np.zeros_like(i)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            a, b = before[low], before[i]
            low, i = np.where(one, zeros + a, low - a), np.where(one, zeros + b, i - b)
        return i - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end rows of the suffixes that start with each phrase.

        ``phrases`` is a matrix with a phrase a row, from the left; no phrase is empty.
        """
        first = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), len(self.last), np.int64)
        for k in range(phrases.shape[1]):
            live = np.flatnonzero((k < lengths) & (first < end))
            symbol = phrases[live, lengths[live] - 1 - k]
            both = self.rank(np.tile(symbol, 2), np.concatenate([first[live], end[live]]))
            first[live] = self.starts[symbol] + both[: len(live)]
            end[live] = self.starts[symbol] + both[len(live) :]
        return first, np.maximum(first, end)

    def locate(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the range and position in the sequence, for every row of the ranges."""
        sizes = end - first
        owner = np.repeat(np.arange(len(first)), sizes)
        row = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
        steps = np.zeros(len(row), np.int64)
        walking = np.flatnonzero(~self.sampled[row])
        while len(walking):
            symbol = self.last[row[walking]].astype(np.int64)
            row[walking] = self.starts[symbol] + self.rank(symbol, row[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return owner, self.positions[self.sample_rank[row]] + steps
