"""Searches through the word index equal a plain scoring of every page."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex

from noticeflow.plans import search
from noticeflow.plans.frontier import LATEST_CAPTURE_PER_URL_SQL
from noticeflow.session import fresh_dir


def plain_search(texts: dict[str, str], queries: set[str], k: int) -> dict:
    split = lambda text: regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    pages = {url: Counter(split(text)) for url, text in texts.items()}
    holding = Counter(word for counts in pages.values() for word in counts)
    mean = sum(c.total() for c in pages.values()) / max(1, len(pages))
    found = {}
    for query in queries:
        scores = []
        for url, counts in pages.items():
            shared = [w for w in dict.fromkeys(split(query)) if w in counts]
            if shared:
                scores.append((-round(sum(
                    math.log(1 + (len(pages) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * counts[w] / (counts[w] + 1.2 * (0.25 + 0.75 * counts.total() / mean))
                    for w in shared), 9), url.encode()))
        for rank, (score, url) in enumerate(sorted(scores)[:k], 1):
            found[query, rank] = url.decode(), -score
    return found


def assert_found(rows, want):
    found = {(r.query, r.rank): (r.url, r.score) for r in rows}
    assert len(rows) == len(found) and found.keys() == want.keys()
    for key, (url, score) in want.items():
        assert found[key][0] == url and abs(found[key][1] - score) < 2e-9, key


def test_made_up_pages(spark):
    # Pages and queries made up for the test.
    texts = {"u1": "Acme, ACME! <b>acme</b>", "u2": "acme studio", "u3": "", "u4": "스튜디오 café café", "u5": "acme studio", "u6": "...", "u7": "x" * 100_000 + " 42"}
    queries = ["Acme acme", "studio ACME", "café", "스튜디오", "42", "none", "", None, "Acme acme"]
    index_dir = fresh_dir(spark, "words")
    search.write_word_index(spark, spark.createDataFrame(list(texts.items()), "url string, text string"), index_dir)
    asked = spark.createDataFrame([(q,) for q in queries], "query string")
    want = plain_search(texts, set(queries) - {None}, 2)
    assert [want["studio ACME", r][0] for r in (1, 2)] == ["u2", "u5"]
    assert_found(search.search(spark, index_dir, asked, 2).collect(), want)


def test_no_pages(spark):
    index_dir = fresh_dir(spark, "words")
    search.write_word_index(spark, spark.createDataFrame([], "url string, text string"), index_dir)
    assert search.search(spark, index_dir, spark.createDataFrame([("a",)], "query string")).collect() == []
