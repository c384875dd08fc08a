"""A full-text index of a sequence of symbols that finds many phrases at once."""

from __future__ import annotations

import numpy as np

BREAK = 0  # a symbol that no phrase contains


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes, where every :data:`BREAK` counts as a symbol of its own, the earlier the smaller.

    The sequence must end with a break.  A first sort orders suffixes by as many symbols as fit into
    64 bits beside their position; those that are still equal are then ordered by the ranks of their
    continuations, over twice as many symbols each time.
    """
    n = len(symbols)
    place_bits, symbol_bits = int(n).bit_length(), max(1, int(symbols.max()).bit_length())
    known = max(1, (63 - place_bits) // symbol_bits)
    keys, unbroken = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    for k in range(known):
        keys <<= symbol_bits
        if k < n:
            keys[: n - k] |= np.where(unbroken[: n - k], symbols[k:], 0)
            unbroken[: n - k] &= symbols[k:] != BREAK
    place = (np.int64(1) << place_bits) - 1
    packed = np.sort(keys << place_bits | np.arange(n))
    order = packed & place
    # A suffix with a break among its known symbols has its final place already.
    new = np.append(True, (packed[1:] ^ packed[:-1]) > place) | ~unbroken[order]
    ranks = np.empty(n, dtype=np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while True:
        tied = ~new | np.append(~new[1:], False)
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        these = order[at]
        by = np.lexsort((ranks[np.minimum(these + known, n - 1)], ranks[these]))
        these = order[at] = these[by]
        group, following = ranks[these], ranks[np.minimum(these + known, n - 1)]
        new[at] = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        ranks[these] = at[np.maximum.accumulate(np.where(new[at], np.arange(len(at)), 0))]
        known *= 2


class FMIndex:
    """Finds phrases by backward search and their places by sampled suffix positions.

    ``symbols`` are small whole numbers, with :data:`BREAK` wherever no phrase can continue.
    The last column of the sorted suffixes is kept as a wavelet tree, one row of bits per
    bit of a symbol, whose running counts answer how often a symbol occurs before a row.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 16) -> None:
        symbols = np.append(symbols, BREAK).astype(np.int64)
        suffixes = sorted_suffixes(symbols)
        self.last = symbols[suffixes - 1]
        counts = np.bincount(symbols, minlength=2)
        self.smaller = np.append(0, np.cumsum(counts))  # suffixes that begin with a smaller symbol
        # No step leads across a break, so what follows one is always sampled.
        sampled = (suffixes % sample == 0) | (self.last == BREAK)
        self.sampled, self.positions = sampled, np.where(sampled, suffixes, -1)
        self.levels: list[tuple[int, np.ndarray, int]] = []
        column = self.last
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (column >> bit & 1).astype(bool)
            before = np.zeros(len(column) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(column) - int(before[-1])))
            column = np.concatenate([column[~ones], column[ones]])

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before the given row."""
        first = np.zeros(len(rows), dtype=np.int64)
        for bit, before, zeros in self.levels:
            ones = (symbols >> bit & 1).astype(bool)
            high, base = before[rows], before[first]
            rows = np.where(ones, zeros + high, rows - high)
            first = np.where(ones, zeros + base, first - base)
        return rows - first

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences as ``(phrase index, position)``.  Phrases are the rows of a matrix, aligned to its right edge."""
        known = phrases.max(axis=1, initial=0) < len(self.smaller) - 1
        alive = np.flatnonzero(known & (lengths > 0))
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.where(np.isin(np.arange(len(phrases)), alive), len(self.last), 0)
        for step in range(1, phrases.shape[1] + 1):
            alive = alive[(low[alive] < high[alive])]
            now = alive[lengths[alive] >= step]
            if not len(now):
                break
            symbol = phrases[now, -step]
            low[now] = self.smaller[symbol] + self.rank(symbol, low[now])
            high[now] = self.smaller[symbol] + self.rank(symbol, high[now])
        sizes = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), sizes)
        rows = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]
        return which, self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions of sorted suffixes: step back through the text to the nearest sampled one."""
        steps, open_ = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        rows = rows.copy()
        while True:
            open_ = open_[~self.sampled[rows[open_]]]
            if not len(open_):
                return self.positions[rows] + steps
            symbol = self.last[rows[open_]]
            rows[open_] = self.smaller[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
