"""Test passages are found and cut exactly as by a plain search."""

from __future__ import annotations

import random
import re

import numpy as np

from noticeflow.llm.decontamination import remove_test_passages
from noticeflow.llm.fm_index import BREAK, FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, items: list[tuple[str | None, str | None]], window: int) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        its = words(item_text)
        size = min(window, len(its))
        for k in range(len(its) - size + 1) if size else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == its[k : k + size]:
                    hit.update(range(at, at + size))
                    found |= {item} - {None}
    return len(own), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 4, 3000)
    phrases, lengths = np.zeros((60, 5), dtype=np.int64), rng.integers(1, 6, 60)
    for row, size in zip(phrases, lengths):
        row[5 - size :] = rng.integers(1, 5, size)
    which, positions = FMIndex(symbols).find(phrases, lengths)
    want = {
        (k, at) for k, size in enumerate(lengths) for at in range(len(symbols) - size + 1)
        if (symbols[at : at + size] == phrases[k, 5 - size :]).all()
    }
    assert BREAK not in symbols[positions] and sorted(want) == sorted(zip(which.tolist(), positions.tolist()))


def test_documents_match_a_plain_search(spark):
    rng = random.Random(2)
    vocabulary = ["Ab", "ß", "c3", "é", "the", "of", "Zz"]
    passage = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [("7", passage(9)), ("10", passage(6)), ("10", passage(5)), ("2", "of ß"), (None, passage(7)), ("3", None), ("4", "?!"), ("5", "")]
    docs = [(k, passage(rng.randint(0, 60)), "x") for k in range(60)]
    docs += [(60, None, "x"), (61, "", "x"), (None, items[0][1], None), (5, f"Start; {items[0][1].upper()}... end", "x")]
    docs += [(62, f"{passage(4000)} {items[0][1]} {passage(4000)}", "x")] * 2
    frame = spark.createDataFrame(docs, "doc_id long, text string, hits string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    for item_bytes in (1 << 20, 30):  # in one block and in several
        rows = remove_test_passages(spark, frame, tests, window=5, item_bytes=item_bytes).collect()
        key = lambda x: (str(x[0]), x[1:])
        found = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows), key=key)
        assert found == sorted(((d, *expected(text, items, 5)) for d, text, _ in docs), key=key)
        assert all(sum(r.hits[1::2]) - sum(r.hits[::2]) == r.n_hit for r in rows)
        assert all(len(words(r.text)) == r.n_words - r.n_hit for r in rows)


def test_cut_keeps_what_is_around(spark):
    docs = spark.createDataFrame([(1, "Before. One, two three!  After"), (2, "nothing here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two THREE")], "item_id long, text string")
    texts = {r.doc_id: r.text for r in remove_test_passages(spark, docs, items).collect()}
    assert texts == {1: "Before.\n!  After", 2: "nothing here"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert remove_test_passages(spark, docs.limit(0), items).count() == 0
    assert remove_test_passages(spark, docs, items.limit(0)).first().n_hit == 0
