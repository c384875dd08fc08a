"""Whitened vectors match a plain eigenvalue decomposition, whatever the vectors look like."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest

from noticeflow.llm.whitening import run_whitened_embeddings, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def expected(vectors: list[list[float]], components: int = 4):
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for v in vectors], dtype=np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    k = min(components, int((values > 1e-9 * values[0]).sum()))
    return n, ((n * x.astype(object) - sums) ** 2).sum(axis=1), (x - sums / n) @ directions[:, :k] / np.sqrt(values[:k]), values[:k] / values.sum()


def check(rows, model, vectors):
    n, deviation, whitened, explained = expected(vectors)
    assert model.n == n and np.allclose(model.explained, explained, rtol=1e-9) and model.identity_error < 1e-9
    found = np.array([r.whitened for r in rows]).reshape(len(rows), -1)
    assert [int(r.deviation) for r in rows] == deviation.tolist()
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.allclose(found * signs, whitened, atol=1e-6)


@pytest.mark.parametrize("kind", ["plain", "dependent", "nearly dependent", "narrow", "few"])
def test_matches_plain_decomposition(spark, kind):
    rng = np.random.default_rng(21)
    vectors = rng.normal(size=(400, 12)) * np.linspace(3, 0.5, 12) + 5
    if kind == "dependent":
        vectors[:, 3], vectors[:, 4] = vectors[:, 2], 1.5
    elif kind == "nearly dependent":
        vectors[:, :6] *= 1e5
        vectors[:, 3] = vectors[:, 2] + rng.normal(size=400) / 50
    elif kind == "narrow":
        vectors = vectors[:, :2]
    elif kind == "few":
        vectors = vectors[:3]
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 300, axis=0)]).tolist()
    frame = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], SCHEMA)
    rows, model = whiten(spark, frame.repartition(5))
    check(rows.orderBy("vec_id").collect(), model, vectors)


def test_odd_vectors(spark):
    good = [[float(k % 3), float(k % 5), 1.0 / (k + 1)] for k in range(30)]
    bad = [None, [], [1.0, None, 2.0], [1.0, math.nan, 2.0], [math.inf, 1.0, 2.0], [1.0, 2.0]]
    rows, model = whiten(spark, spark.createDataFrame([(k, v, "x") for k, v in enumerate(good + bad)], SCHEMA))
    check(rows.orderBy("vec_id").collect(), model, good)
    for vectors in ([], bad[:5], [[1.0, 2.0]] * 3):
        rows, model = whiten(spark, spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], SCHEMA))
        assert [list(r.whitened) for r in rows.collect()] == ([[]] * 3 if len(vectors) == 3 else [])
    rows, _ = whiten(spark, spark.createDataFrame([(None, [3e38, 0.0], "x"), (2, [-3e38, 1.0], "x")], SCHEMA))
    assert rows.count() == 2 and all(np.isfinite(r.whitened).all() for r in rows.collect())


def test_report_over_embeddings(spark, sf001):
    rows = run_whitened_embeddings(spark, sf001).collect()
    vectors = duckdb.sql(f"SELECT embedding FROM '{os.path.join(sf001, 'embeddings.parquet')}' ORDER BY vec_id").fetchall()
    n, deviation, whitened, explained = expected([v for v, in vectors])
    by_component = sorted(rows, key=lambda r: (r.component, r.vec_id))
    assert len(rows) == 4 * len(vectors) and {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    for k in range(4):
        own = by_component[k * len(vectors) : (k + 1) * len(vectors)]
        assert [r.deviation for r in own] == deviation.tolist() and own[0].explained == pytest.approx(explained[k])
        assert abs(np.array([r.whitened for r in own]) @ whitened[:, k]) == pytest.approx((whitened[:, k] ** 2).sum(), rel=1e-6)
