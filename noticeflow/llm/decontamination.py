"""Find and cut passages of test sets out of training documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.fm_index import BREAK, FMIndex
from noticeflow.llm.names import keeps_other_columns
from noticeflow.llm.storage import written
from noticeflow.llm.words import ALPHANUMERIC, Chunk, Words, chunks, split
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import read_table

SHARD_BYTES = 2 << 20
ITEM_BYTES = 8 << 20
# What a search adds to each document; hits are runs of words, as first and last (exclusive) word in turn.
FOUND = {"n_words": "long", "n_hit": "long", "item_ids": "array<string>", "hits": "array<long>"}


class Phrases(NamedTuple):
    """Distinct windows of test items, as symbols that stand for their words."""

    vocabulary: np.ndarray  # sorted word hashes; word i has symbol i + 1
    windows: np.ndarray  # one row each, aligned to the right edge
    lengths: np.ndarray
    items: list[str | None]
    window_items: np.ndarray  # pairs of a window and an item, sorted by window


def phrases_of(items: pa.Table, window: int) -> Phrases:
    """All runs of ``window`` words of each item; an item of fewer words, but not none, is one window."""
    hashes, owners, lengths = [], [], []
    texts = items["text"].combine_chunks()
    for chunk in chunks(texts):
        words = split(chunk, ALPHANUMERIC)
        for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            size = min(window, b - a)
            for start in range(a, b - size + 1) if size else ():
                row = np.zeros(window, dtype=np.uint64)
                row[window - size :] = words.hashes[start : start + size]
                hashes.append(row)
                owners.append(chunk.first + k)
                lengths.append(size)
    rows = np.array(hashes, dtype=np.uint64).reshape(-1, window)
    sizes = np.array(lengths, dtype=np.int64)
    used = np.arange(window) >= window - sizes[:, None]
    vocabulary = np.unique(rows[used])
    symbols = np.where(used, np.searchsorted(vocabulary, rows) + 1, BREAK)
    windows, which = np.unique(symbols, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.reshape(-1), np.array(owners, dtype=np.int64)], axis=1), axis=0)
    return Phrases(vocabulary, windows, (windows != BREAK).sum(axis=1), items["item_id"].to_pylist(), pairs)


def _symbols(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The words of a shard as symbols, and the word behind each symbol.

    Words that no test item contains become breaks.  Runs between breaks that are too short
    for any window are left out of the index.
    """
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[at] == words.hashes, at + 1, BREAK)
    first = words.first[:-1]
    edges = np.unique(first[first < len(symbols)])
    symbols, behind = np.insert(symbols, edges, BREAK), np.insert(np.arange(len(symbols)), edges, -1)
    sizes = np.diff(np.append(np.flatnonzero(symbols == BREAK), len(symbols)))  # of a break and the run after it
    keep = np.repeat(sizes > phrases.lengths.min(), sizes)
    return symbols[keep], behind[keep]


def _search(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard lie in an occurrence of a window, and the ``(text, item)`` pairs with such windows."""
    hit = np.zeros(len(words.hashes), dtype=bool)
    if not len(phrases.windows) or not len(hit):
        return hit, np.zeros((0, 2), dtype=np.int64)
    symbols, behind = _symbols(words, phrases)
    which, positions = FMIndex(symbols).find(phrases.windows, phrases.lengths)
    starts = behind[positions]
    change = np.bincount(starts, minlength=len(hit) + 1) - np.bincount(starts + phrases.lengths[which], minlength=len(hit) + 1)
    hit = np.cumsum(change)[:-1] > 0
    texts = np.searchsorted(words.first, starts, side="right") - 1
    found = np.unique(np.stack([texts, which], axis=1), axis=0)
    low, high = (np.searchsorted(phrases.window_items[:, 0], found[:, 1], side=s) for s in ("left", "right"))
    sizes = high - low
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
    return hit, np.unique(np.stack([np.repeat(found[:, 0], sizes), phrases.window_items[at, 1]], axis=1), axis=0)


def _runs(hit: np.ndarray, first: np.ndarray) -> list[list[int]]:
    """Per text, its runs of hit words as first and last (exclusive) word in turn."""
    runs: list[list[int]] = [[] for _ in first[1:]]
    for k in np.flatnonzero(np.diff(np.append(0, np.cumsum(hit))[first])):
        own = np.concatenate([[False], hit[first[k] : first[k + 1]], [False]])
        runs[k] = np.flatnonzero(own[1:] != own[:-1]).tolist()
    return runs


def _cut(chunk: Chunk, words: Words, hit: np.ndarray) -> list[bytes]:
    """The texts of a shard without their runs of hit words; what was around them is joined by a line break."""
    texts = []
    for k, (a, b) in enumerate(zip(chunk.offsets[:-1], chunk.offsets[1:])):
        first, last = words.first[k], words.first[k + 1]
        own = np.concatenate([[False], hit[first:last], [False]])
        opens, closes = np.flatnonzero(own[1:] & ~own[:-1]), np.flatnonzero(own[:-1] & ~own[1:])
        cuts = [a, *np.stack([words.starts[first + opens], words.ends[first + closes - 1]], axis=1).reshape(-1), b]
        pieces = [chunk.data[x:y].tobytes().strip(b" \t\n\v\f\r") for x, y in zip(cuts[::2], cuts[1::2])]
        texts.append(b"\n".join(p for p in pieces if p) if len(opens) else chunk.data[a:b].tobytes())
    return texts


def _find(phrases: Phrases, cut: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], SHARD_BYTES):
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                words = split(chunk, ALPHANUMERIC)
                hit, pairs = _search(words, phrases)
                for k, earlier in enumerate(rows["hits"].to_pylist()):
                    for a, b in zip(earlier[::2], earlier[1::2]):
                        hit[words.first[k] + a : words.first[k] + b] = True
                items = rows["item_ids"].to_pylist()
                for text, item in pairs.tolist():
                    if phrases.items[item] is not None:
                        items[text].append(phrases.items[item])
                columns = {name: rows[name] for name in rows.schema.names}
                columns |= {
                    "n_words": pa.array(np.diff(words.first)),
                    "n_hit": pa.array(np.diff(np.append(0, np.cumsum(hit))[words.first])),
                    "item_ids": pa.array([sorted(set(x)) if x else x for x in items], pa.list_(pa.string())),
                    "hits": pa.array(_runs(hit, words.first), pa.list_(pa.int64())),
                }
                if cut and hit.any():
                    texts = pa.array(_cut(chunk, words, hit), pa.binary()).cast(rows["text"].type)
                    columns["text"] = pc.if_else(rows["text"].is_valid(), texts, rows["text"])
                yield pa.record_batch(columns)

    return run


@keeps_other_columns("text", added=tuple(FOUND))
def remove_test_passages(
    spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 10, item_bytes: int = ITEM_BYTES
) -> DataFrame:
    """``docs`` without the passages that they share with test items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  Every ``window`` consecutive words of an item, or all words of a
    shorter one, are searched in every document.  Words inside an occurrence are
    cut out of ``text`` with what lies between them.

    Added are ``n_words`` (before the cut), ``n_hit`` (words cut), ``item_ids``
    (texts of the ids of the items found, sorted) and ``hits`` (the runs of words
    cut: first and last, exclusive, in turn).  Columns of ``docs`` that already have
    these names are replaced; all others stay.  A null text has no words and stays
    null.  Items without text are never found, and those without an id are cut
    but not listed.  Items with equal ids count as one.

    Documents are indexed in shards of whole texts where they are read, without a
    shuffle.  Test items are looked up in blocks of about ``item_bytes``: one for
    usual test sets.  More take a pass over the documents each, which adds to what
    earlier ones found, so that neither the driver nor a task ever holds them all.
    """
    ship_package(spark)
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in FOUND],
        *[(F.array() if kind.startswith("array") else F.lit(0)).cast(kind).alias(c) for c, kind in FOUND.items()])
    schema = found.schema
    for k in range(blocks):
        phrases = phrases_of(items.where(block == k).toArrow(), window)
        found = found.mapInArrow(_find(phrases, cut=k == blocks - 1), schema)
        if k < blocks - 1:
            found = written(spark, found, "passages")
    return found


def run_test_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, those shared with ``benchmark`` items, and a fingerprint of these items."""
    found = remove_test_passages(
        spark, read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark", ["item_id", "text"]))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
