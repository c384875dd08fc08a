"""A mix meets its targets, keeps to whole copies and is the same on every run."""

from __future__ import annotations

import numpy as np
import pytest

from noticeflow.llm.mixing import draw_mix, flight, land, mix_sources, source_targets


def test_flight_keeps_both_totals_and_expected_chances():
    rng = np.random.default_rng(6)
    sizes, chances = rng.integers(0, 500, 300).astype(float), rng.random(300)
    moved = flight(sizes, chances, rng)
    assert moved.sum() == pytest.approx(chances.sum()) and moved @ sizes == pytest.approx(chances @ sizes)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert set(land(sizes, moved, rng)) <= {0.0, 1.0}
    few = np.array([0.2, 0.5, 0.9, 0.4])
    runs = [land(sizes[:4], flight(sizes[:4], few, np.random.default_rng(k)), np.random.default_rng(k + 9999)) for k in range(4000)]
    assert np.abs(np.mean(runs, axis=0) - few).max() < 0.04


def test_excess_over_twice_a_source_is_shared_again():
    targets = source_targets({"a": 10, "b": 100, None: 100}, [3, 1, 2], 1.5, 2)
    assert targets == pytest.approx({"a": 20, "b": (315 - 20) / 3, None: (315 - 20) * 2 / 3})
    assert source_targets({}, [1], 1.5, 2) == {}


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(7)
    sources = ["big"] * 3000 + ["b"] * 300 + ["c"] * 300 + [None] * 50
    docs = [(k, "w " * int(rng.integers(0, 40)), s, "x") for k, s in enumerate(sources)] + [(9999, None, "void", "x"), (None, "a b", "b", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, size string")
    for block_docs in (20_000, 100):
        rows = mix_sources(spark, frame, block_docs=block_docs).collect()
        assert len(rows) == len(docs)
        taken, target = {}, {}
        for r in rows:
            taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
            target[r.source] = r.target
            assert 0 <= r.copies <= 2
        assert all(abs(taken[s] - target[s]) <= 80 for s in taken)
    again = mix_sources(spark, frame.repartition(7), block_docs=100)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert mix_sources(spark, frame.limit(0)).count() == 0


def test_drawn_documents_keep_their_own_text(spark):
    docs = [(k // 2 if k % 5 else None, f"text {k} " + "w " * (k % 4), "abc"[k % 3], k) for k in range(600)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, size long")
    rows = draw_mix(spark, frame).collect()
    texts = {text: (doc_id, source, len(text.split())) for doc_id, text, source, _ in docs}
    assert len({r.text for r in rows}) == len(rows) < len(docs)
    assert all((r.doc_id, r.source, r.size) == texts[r.text] and r.copies in (1, 2) for r in rows)
    assert sum(r.size * r.copies for r in rows) == pytest.approx(1.5 * sum(n for _, _, n in texts.values()), abs=15)
    again = draw_mix(spark, frame.repartition(7)).collect()
    assert sorted((r.text, r.copies) for r in again) == sorted((r.text, r.copies) for r in rows)
