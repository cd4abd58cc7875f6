"""An FM-index over sequences of word numbers.

The index answers where a phrase occurs by stepping backwards through it: each
step maps an interval of the sorted suffixes to the interval of those that start
one word earlier, with rank queries on a wavelet matrix over the
Burrows-Wheeler transform. All phrases are searched at once as array operations.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the sorted suffixes. Symbol 0 separates: no two zeros are equal, so
    comparisons end there. Suffixes are ranked by their first 1, 2, 4, ... symbols;
    only those still tied are sorted again. The last symbol must be 0."""
    n, zeros = len(symbols), int((symbols == 0).sum())
    key = symbols.astype(np.int64) + zeros
    key[symbols == 0] = np.arange(zeros)
    order = np.argsort(key, kind="stable")
    ranks = np.empty(n, np.int64)

    def rank(at: np.ndarray, slots: np.ndarray, new: np.ndarray) -> None:
        ranks[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]

    rank(order, np.arange(n), np.diff(key[order], prepend=-1) != 0)
    done, slots = 1, np.arange(n)
    while True:
        tied = ranks[order[slots]]
        same = tied[1:] == tied[:-1]
        open_ = np.zeros(len(slots), bool)
        open_[1:] |= same
        open_[:-1] |= same
        slots = slots[open_]
        if not len(slots):
            return order
        at = order[slots]
        pair = ranks[at] * n + ranks[at + done]
        by = np.argsort(pair, kind="stable")
        order[slots], pair = at[by], pair[by]
        rank(order[slots], slots, np.diff(pair, prepend=-1) != 0)
        done *= 2


class PhraseIndex:
    """Index of ``symbols`` (numbers from 1 to ``top``, 0 between sequences)."""

    def __init__(self, symbols: np.ndarray, top: int, every: int = 16):
        order = suffix_order(symbols)
        self.transform = symbols[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        # Positions are kept for every so many symbols, and where a sequence starts.
        kept = (order % every == 0) | (self.transform == 0)
        self.kept, self.positions = kept, order[kept]
        self.kept_before = np.cumsum(kept) - kept
        self.levels = []
        values = self.transform
        for bit in range(int(top).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            ranks = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=ranks[1:])
            self.levels.append((bit, ranks, len(values) - int(ranks[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def step(self, symbol: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """For each row: how many suffixes sort before ``symbol`` followed by that row's."""
        at = [*rows, np.zeros(len(symbol), np.int64)]
        for bit, ranks, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = [np.where(one, zeros + ranks[x], x - ranks[x]) for x in at]
        return [self.below[symbol] + x - at[-1] for x in at[:-1]]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval of suffixes that start with each row of ``phrases``; rows are
        padded with 0 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.transform), np.int64)
        for k in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((phrases[:, k] > 0) & (low < high))
            if len(live):
                low[live], high[live] = self.step(phrases[live, k], low[live], high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows``: step back to a kept position."""
        out, steps, live, at = np.empty(len(rows), np.int64), 0, np.arange(len(rows)), rows
        while len(live):
            kept = self.kept[at]
            out[live[kept]] = self.positions[self.kept_before[at[kept]]] + steps
            live, at = live[~kept], at[~kept]
            at, steps = (self.step(self.transform[at], at)[0] if len(at) else at), steps + 1
        return out
