"""Ranks and scores match a plain search that scores every document for every item."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from noticeflow.llm.ranked_search import rank_documents, run_ranked_search


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, most):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    n_docs, n_terms = len(bags), sum(bag.total() for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    found = []
    for item_id, wanted in asked.items():
        scored = []
        for doc_id, bag in bags:
            m = 100 - 50 + (50 * bag.total() * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * bag[t]) // (1000 * bag[t] + 20 * m))
                for t in wanted if t in bag)
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("sizes", [{}, {"block_docs": 40, "bundle_items": 3}, {"owners": ()}])
def test_matches_plain_search(spark, sizes):
    rng = random.Random(31)
    words = [f"w{int(200 * rng.random() ** 3)}" for _ in range(4000)] + ["ÉTÉ", "Zebra", "x9"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randint(1, 60))) + rng.choice([".", "!", " THE end"])) for k in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "..."), (None, "w1 w2 zebra"), (7, docs[7][1]), (2000, "w3 the " * 20_000)]
    docs += [(3000 + k, docs[5][1]) for k in range(60)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for k in range(12)]
    items += [(90, None), (91, "unseen"), (5, "the end"), (None, "zebra"), (92, "the the THE")]
    frames = (spark.createDataFrame([(*row, "x") for row in rows], f"{name} long, text string, term string").repartition(3) for rows, name in ((docs, "doc_id"), (items, "item_id")))
    rows = rank_documents(spark, *frames, most=50, **sizes).collect()
    assert sorted(map(tuple, rows), key=str) == plain_search(docs, items, 50)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(spark, docs.limit(0), items).count() == 0
    assert rank_documents(spark, docs, items.limit(0)).count() == 0


def test_search_of_benchmark_items(spark, sf001):
    read = lambda name, columns: duckdb.sql(f"SELECT {columns} FROM '{os.path.join(sf001, name)}.parquet'").fetchall()
    rows = run_ranked_search(spark, sf001).collect()
    assert sorted(map(tuple, rows), key=str) == plain_search(read("documents", "doc_id, text"), read("benchmark", "item_id, text"), 50)
