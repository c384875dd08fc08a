"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from noticeflow.plans import approx as ap
from noticeflow.plans import targeting as t
from tests.oracle import duck


def _close(est, exact):
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_top_reporters(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute("SELECT reporter_name, count(DISTINCT row(request_id)) FROM takedown_requests "
                             "GROUP BY ALL").fetchall())
    ranked = sorted(exact.values(), reverse=True)
    cut = ranked[24] if len(ranked) >= 25 else 0
    got = {r.reporter_name: r.request_count for r in ap.run_approx_top_reporters(spark, sf01).collect()}
    assert len(got) <= 25
    assert all(_close(got[k], exact[k]) for k in got)
    assert all(k in got for k, n in exact.items() if n >= 1.1 * cut)
    assert all(exact[k] >= 0.9 * cut for k in got)


def test_platform_share(spark, sf01):
    exact = {(r.month, r.category): r for r in t.run_platform_share(spark, sf01).collect()}
    got = {(r.month, r.category): r for r in ap.run_approx_platform_share(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, r in got.items():
        assert _close(r.request_count, exact[k].request_count)
        assert abs(r.proportion - exact[k].proportion) <= 0.02


def test_distinct_domains(spark, sf01):
    rows = duck(sf01).execute(
        f"SELECT {t.DOMAIN_CATEGORY_SQL} AS c, count(DISTINCT domain), count(*) FROM takedown_domains GROUP BY ALL"
    ).fetchall()
    exact = {c: (d, n) for c, d, n in rows}
    got = {r.category: (r.distinct_domains, r.rows) for r in ap.run_approx_distinct_domains_by_category(spark, sf01).collect()}
    assert set(got) == set(exact)
    for c, (d, n) in got.items():
        assert _close(d, exact[c][0]) and n == exact[c][1]
