"""Near-duplicate documents match a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

from noticeflow.llm.near_dups import near_duplicates, prefix_length
from tests.llm.test_decontamination import words


def shingle_set(text: str | None) -> set:
    own = words(text)
    size = min(5, len(own))
    return {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else set()


def expected(docs: dict) -> dict:
    sets = {k: shingle_set(text) for k, text in docs.items()}
    links, root = dict.fromkeys(docs, 0), {k: k for k in docs}
    pairs = [(a, b) for a in docs for b in docs if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in docs:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return {k: (links[k], root[k], root[k] == k) for k in docs}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    docs = {}
    for k in range(40):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(60, 200))]
        for copy in range(rng.randint(1, 6)):
            changed = list(text)
            for _ in range(copy // 2):
                changed[rng.randrange(len(text))] = "new"
            docs[len(docs)] = " ".join(changed)
    docs |= {500: None, 501: "", 502: "?!", 503: "one two", 504: "One, TWO", 505: "one"}
    docs |= {600: " ".join(vocabulary * 100), 601: " ".join(vocabulary * 101)}
    frame = spark.createDataFrame([(k, text, "x") for k, text in docs.items()], "doc_id long, text string, kept string")
    want = expected(docs)
    assert sum(links > 0 for links, _, _ in want.values()) > 60
    for tile_docs in (512, 3):
        found = near_duplicates(spark, frame, tile_docs=tile_docs, recall=0.99999)
        assert {r.doc_id: (r.n_links, r.group_id, r.kept) for r in found.collect()} == want
    repeated = near_duplicates(spark, frame.union(frame).union(spark.createDataFrame([(None, "one two", "x")], frame.schema)), recall=0.99999)
    assert {r.doc_id: (r.n_links, r.group_id, r.kept) for r in repeated.collect()} == want
    assert near_duplicates(spark, frame.limit(0)).count() == 0


def test_recall_at_the_defaults(spark):
    rng = random.Random(6)
    docs, close = [], 0
    for k in range(1500):
        text = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(80, 200))]
        changed = list(text)
        for _ in range(len(text) // rng.choice([35, 45, 60])):
            changed[rng.randrange(len(text))] = "new"
        docs += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(changed))]
        a, b = shingle_set(docs[-2][1]), shingle_set(docs[-1][1])
        close += len(a & b) >= 0.8 * len(a | b)
    found = near_duplicates(spark, spark.createDataFrame(docs, "doc_id long, text string"))
    linked = sum(r.n_links for r in found.collect()) // 2
    assert 900 < close < 1500 and 0.99 * close <= linked <= close


def test_prefix_is_shortened_until_recall_is_met():
    for recall in (0.5, 0.9, 0.99):
        n = prefix_length(24, 8, 0.8, recall)
        assert 1 - (1 - 0.8**n) ** 24 >= recall and (n == 8 or 1 - (1 - 0.8 ** (n + 1)) ** 24 < recall)
