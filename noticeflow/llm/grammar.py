"""Compress a sequence of ids by a grammar of frequent pairs, so that any part of it can be read alone.

A rule stands for two neighbouring symbols, each an id or an earlier rule.  Round by round the most frequent
pairs of neighbours become rules and are replaced wherever they occur.  What is left is a shorter sequence of
symbols; the length of every rule's expansion tells which of them hold a wanted part.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROUNDS = 8
MIN_COUNT = 4  # of a pair that is worth a rule
TABLE_SIZE = 1 << 22  # pairs of symbols looked up in a table
MAX_EXPANSION = 256  # ids that one rule may stand for, which bounds the table of expansions


class Grammar(NamedTuple):
    """``symbols`` below ``base`` are ids; symbol ``base + k`` is rule k, which stands for the pair ``rules[k]``."""

    base: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray  # ids that each rule stands for

    def sizes(self) -> np.ndarray:
        """How many ids each symbol of the sequence stands for."""
        return np.append(self.lengths, 1)[np.where(self.symbols < self.base, len(self.lengths), self.symbols.astype(np.int64) - self.base)]


def _packed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of symbols as one number each, twice as wide as a symbol, so that pairs of short symbols are sorted faster."""
    bits = 8 * first.itemsize
    wide = np.dtype(f"u{2 * first.itemsize}").type
    return first.astype(wide) << wide(bits) | second


def _unpacked(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = 4 * pairs.itemsize
    return pairs >> pairs.dtype.type(bits), pairs & pairs.dtype.type((1 << bits) - 1)


def _apply(symbols: np.ndarray, pairs: np.ndarray, base: int) -> np.ndarray:
    """Replace each of ``pairs``, packed and sorted, by the symbol ``base`` plus its index."""
    first, second = _unpacked(pairs)
    opens, closes = np.zeros(base + 1, dtype=bool), np.zeros(base + 1, dtype=bool)
    opens[first] = closes[second] = True
    at = np.flatnonzero(opens[symbols[:-1]] & closes[symbols[1:]])
    # A table by both symbols, each numbered among those of its side, is faster than a search, but only while it is small.
    row, column = np.cumsum(opens, dtype=np.int32) - 1, np.cumsum(closes, dtype=np.int32) - 1
    width = int(column[-1]) + 1
    if (int(row[-1]) + 1) * width <= TABLE_SIZE:
        table = np.full((int(row[-1]) + 1) * width, -1, dtype=np.int32)
        table[row[first] * width + column[second]] = np.arange(len(pairs))
        rule = table[row[symbols[at]] * width + column[symbols[at + 1]]]
        hit = rule >= 0
    else:
        found = _packed(symbols[at], symbols[at + 1])
        rule = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
        hit = pairs[rule] == found
    at, rule = at[hit], rule[hit]
    # Of pairs that overlap, every second one is replaced.
    starts = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
    free = (at - starts) % 2 == 0
    at, rule = at[free], rule[free]
    symbols = symbols.copy()
    symbols[at] = base + rule
    return np.delete(symbols, at + 1)


def compress(ids: np.ndarray, base: int, rounds: int = ROUNDS) -> Grammar:
    """The grammar of ``ids``, all below ``base``.  Symbols take 16 bits where the ids leave room for rules, else 32."""
    most = (1 << 16) - base if base < 60_000 else 1 << 16
    symbols = ids.astype(np.uint16 if base + most <= 1 << 16 else np.uint32)
    rules, lengths = np.zeros((0, 2), dtype=np.uint32), np.zeros(0, dtype=np.int64)
    for k in range(rounds):
        packed, counts = np.unique(_packed(symbols[:-1], symbols[1:]), return_counts=True)
        packed, counts = packed[counts >= MIN_COUNT], counts[counts >= MIN_COUNT]
        pairs = np.stack(_unpacked(packed), axis=1).astype(np.uint32)
        size = np.append(np.ones(base, dtype=np.int64), lengths)[pairs].sum(axis=1)
        order = np.lexsort((packed, -counts))
        best = np.sort(order[size[order] <= MAX_EXPANSION][: (most - len(rules)) // (rounds - k)])
        if not len(best):
            break
        symbols = _apply(symbols, packed[best], base + len(rules))
        rules, lengths = np.concatenate([rules, pairs[best]]), np.append(lengths, size[best])
    return Grammar(base, symbols.astype(np.uint16 if base + len(rules) <= 1 << 16 else np.uint32), rules, lengths)


def expansions(base: int, rules: np.ndarray) -> list[list[int]]:
    """The ids that each rule stands for."""
    found: list[list[int]] = []
    for a, b in rules.tolist():
        found.append((found[a - base] if a >= base else [a]) + (found[b - base] if b >= base else [b]))
    return found


def expand(grammar: Grammar) -> np.ndarray:
    """The ids that ``grammar`` was made of."""
    symbols = grammar.symbols.astype(np.int64)
    table = np.array([x for ids in expansions(grammar.base, grammar.rules) for x in ids], dtype=np.uint32)
    starts = np.cumsum(grammar.lengths) - grammar.lengths
    sizes = grammar.sizes()
    ends = np.cumsum(sizes)
    ids = np.empty(int(sizes.sum()), dtype=np.uint32)
    plain = symbols < grammar.base
    ids[ends[plain] - 1] = symbols[plain]
    rule, own = symbols[~plain] - grammar.base, sizes[~plain]
    inner = np.arange(int(own.sum())) - np.repeat(np.cumsum(own) - own, own)
    ids[np.repeat(ends[~plain] - own, own) + inner] = table[np.repeat(starts[rule], own) + inner]
    return ids
