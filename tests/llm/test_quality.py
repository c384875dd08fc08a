"""Junk is told from prose without labels, and short clean texts are left alone."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from noticeflow.llm.quality import LABELLERS, agree, learn_quality, score_quality, verdicts_of


def made_up(rng: random.Random, kind: str, n: int) -> str:
    """Invented text: prose, or one kind of junk."""
    words = ["".join(rng.choice(["la", "ther", "on", "mi", "est", "ing", "ou"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    if kind == "menu":
        return " | ".join(words)
    if kind == "shout":
        return " ".join(f"{w.upper()}!!" for w in words)
    if kind == "noise":
        return " ".join(w + rng.choice(["###", "$$$", "%%%"]) for w in words)
    if kind == "stuck":
        return " ".join(words[:1] * n)
    return " ".join(words).capitalize() + "."


def test_agreement_recovers_how_far_labellers_can_be_trusted():
    rng = np.random.default_rng(10)
    bad = rng.random(50_000) < 0.2
    right = np.linspace(0.7, 0.95, len(LABELLERS))
    verdicts = np.where(rng.random((len(bad), len(right))) < right, bad[:, None], ~bad[:, None]).astype(int)
    patterns, which, counts = np.unique(verdicts @ 3 ** np.arange(len(right)), return_inverse=True, return_counts=True)
    assert (verdicts_of(patterns)[which] == verdicts).all()
    found, chances = agree(patterns, counts)
    assert ((found[which] > 0.5) == bad).mean() > 0.97
    assert np.abs(chances[0, :, 0] - right).max() < 0.03 and np.abs(chances[1, :, 1] - right).max() < 0.03


def test_junk_is_told_from_prose(spark):
    rng = random.Random(11)
    kinds = ["prose"] * 16 + ["menu", "shout", "noise", "stuck"]
    rows = [(k, made_up(rng, kinds[k % 20], rng.randint(30, 200)), kinds[k % 20]) for k in range(1000)]
    rows += [(2000 + k, made_up(rng, "prose", k), "prose") for k in range(1, 6)] + [(3000, None, "empty"), (3001, " \n", "empty")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    model = learn_quality(spark, frame)
    assert set(model.trust) == set(LABELLERS)
    new = spark.createDataFrame([(k, made_up(rng, kinds[k % 20], 90), kinds[k % 20]) for k in range(400)], "doc_id long, text string, kind string")
    assert {(r.kind == "prose") == (r.quality >= 0.5) for r in score_quality(spark, new, model).collect()} == {True}
    known = {r.doc_id: r.quality for r in score_quality(spark, frame, model).collect()}
    assert len(known) == len(rows) and known[3000] == known[3001] == 0
    assert all(known[2000 + k] >= 0.5 for k in range(1, 6))


def test_empty_table(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string").where(F.lit(False))
    assert score_quality(spark, frame, learn_quality(spark, frame)).count() == 0
