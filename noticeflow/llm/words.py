"""Vectorised word splitting and hashing of Arrow text columns.

The texts of a record batch lie one after another in a single UTF-8 buffer.
:func:`chunks` cuts it into runs of whole texts of about a megabyte, and
:func:`split` finds and hashes all words of such a run with a few numpy passes,
so that no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
# A shingle's hash has 48 bits; the other 16 tell the texts of a chunk apart while they are sorted.
_HASH_BITS, _INDEX_BITS = np.uint64(48), np.uint64(16)
CHUNK_TEXTS = (1 << 16) - 1


def _byte_class(separators: str) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators.encode())] = False
    return table


# Words of letters and digits: every ASCII byte but 0-9, A-Z and a-z separates.
ALPHANUMERIC = _byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
# Words between white space.
SPACED = _byte_class(" \t\n\v\f\r")


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


# One random value per byte; A-Z share those of a-z.
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table[:n]


class Chunk(NamedTuple):
    """Whole texts ``first`` to ``last`` (exclusive) of a batch as bytes; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """All words of a chunk in order; those of text i are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def texts(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Runs of whole texts of up to ``limit`` bytes, or one text if it is longer.  Null counts as empty."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, first + CHUNK_TEXTS)
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def split(chunk: Chunk, word_bytes: np.ndarray) -> Words:
    """The words of a chunk: longest runs of ``word_bytes`` within one text, hashed with A-Z taken as a-z."""
    data, offsets = chunk.data, chunk.offsets
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word ends where its text does
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power_table(_BASE, n), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))
    return Words(starts, ends, np.searchsorted(starts, offsets), hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per text, sorted: ``(values, first)``, as in :class:`Words`.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(words.first)
    n_texts, n = len(counts), len(words.hashes)
    texts = words.texts()
    left = words.first[1:][texts] - np.arange(n)  # words from here to the end of the text
    head = np.minimum(counts, size)[texts]
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        term = words.hashes[k:] * np.uint64(2 * k + 1) ^ np.uint64(k)
        sums[: n - k] += np.where(left[: n - k] > k, mixed(term), np.uint64(0))
    keep = left >= head
    # The text's index goes into the upper bits, so that one sort orders all texts.
    packed = np.unique(mixed(sums[keep]) >> _INDEX_BITS | texts[keep].astype(np.uint64) << _HASH_BITS)
    first = np.searchsorted(packed, np.arange(n_texts + 1, dtype=np.uint64) << _HASH_BITS)
    return packed & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), first
