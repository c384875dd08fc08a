"""Near-duplicate vectors match a comparison of all pairs in double precision."""

from __future__ import annotations

import numpy as np

from noticeflow.llm.embedding_dups import embedding_near_duplicates, quantise, similar_pairs


def groups(ids: list, vectors: dict, labels: dict, threshold: float) -> dict:
    """The expected rows by comparing every pair."""
    usable = {i for i in ids if vectors[i] is not None and None not in vectors[i] and np.isfinite(vectors[i]).all() and any(vectors[i])}
    links, root = dict.fromkeys(ids, 0), {i: i for i in ids}
    pairs = [
        (a, b) for a in usable for b in usable if a < b and labels[a] is not None and labels[a] == labels[b]
        and np.dot(vectors[a], vectors[b]) / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b]) >= threshold
    ]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (links[i], root[i], root[i] == i) for i in ids}


def test_pairs_near_the_threshold_are_exact():
    rng = np.random.default_rng(3)
    a = rng.normal(size=(700, 24))
    b = a[:500] + rng.normal(size=(500, 24)) * 0.4
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
    codes, scales, lost = quantise(a)
    assert codes.dtype == np.int8 and np.allclose(np.linalg.norm(a - codes * scales[:, None], axis=1), lost)
    found = {(int(i), int(j)) for left, right in similar_pairs(a, b, 0.93) for i, j in zip(left, right)}
    assert found == set(zip(*(x.tolist() for x in np.nonzero(a @ b.T >= 0.93)))) and len(found) > 50


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = {k: (centres[k % 12] + rng.normal(size=8) * 0.25).tolist() for k in range(150)}
    labels = {k: None if k % 29 == 0 else k % 3 % 2 for k in vectors}
    vectors |= {200: None, 201: [0.0] * 8, 202: [float("nan")] * 8, 203: [None] * 8, 204: [], 205: [1e300] * 8, 206: [2e300] * 8, 207: [float("inf")] * 8}
    labels |= dict.fromkeys(range(200, 208), 1)
    rows = [(k, vectors[k], labels[k], "x") for k in vectors]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, kept string")
    for tile_rows in (4096, 20):
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_near_duplicates(spark, frame, tile_rows=tile_rows).collect()}
        want = groups([k for k in vectors if k not in (204, 205, 206)], vectors, labels, 0.93)
        assert found == want | {204: (0, 204, True), 205: (1, 205, True), 206: (1, 205, False)}
    assert embedding_near_duplicates(spark, frame.limit(0)).count() == 0
