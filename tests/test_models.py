"""Learned models: whole outputs, held-out accuracy and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from noticeflow.functions.categories import DEFAULT_LABEL
from noticeflow.plans import models as m
from noticeflow.plans import targeting as t
from noticeflow.sources.tables import DOMAINS, REQUESTS, read_table
from tests.oracle import assert_same, duck


def test_domain_model_covers_every_unlabelled_domain(spark, sf01):
    got = {r.domain: r for r in m.run_learned_domain_category(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(
        f"SELECT domain, count(*) FROM takedown_domains WHERE domain IS NOT NULL "
        f"AND ({t.DOMAIN_CATEGORY_SQL}) = '{DEFAULT_LABEL}' GROUP BY ALL"
    ).fetchall())
    assert set(got) == set(exact)
    assert all(got[d].domain_rows == n for d, n in exact.items())
    assert all(0.0 <= r.confidence <= 1.0 and r.category == r.learned_category for r in got.values())


def test_domain_model_recovers_held_out_rule_labels(spark, sf01):
    held = m.domain_model_holdout(read_table(spark, sf01, DOMAINS, ["domain"]), holdout_percent=20)
    rows = held.select(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col("rule_category") == F.col("learned_category")).cast("double")).alias("acc")).first()
    assert rows.n > 20
    assert rows.acc >= 0.9


def test_domain_model_confidence_floor(spark):
    # Made-up domains for the test.
    rows = [(f"site{i}torrent.example",) for i in range(20)] + [(f"clip{i}.youtube.com",) for i in range(20)]
    rows += [("plain-site.example",), ("",), (None,), ("plain-site.example",)]
    df = spark.createDataFrame(rows, "domain string")
    out = {r.domain: r for r in m.learned_domain_category(df, num_features=1 << 10, min_confidence=1.01).collect()}
    assert set(out) == {"plain-site.example", ""}
    assert out["plain-site.example"].domain_rows == 2
    assert all(r.category == DEFAULT_LABEL for r in out.values())


def test_abuser_model_learns_a_sender_signal(spark):
    # Made-up requests: one sender is always flagged, the others never; a
    # null flag and a null sender are among them.
    reqs = []
    for i in range(400):
        sender = ["Flagged Sender", "Sender A", "Sender B", "Sender C"][i % 4]
        reqs.append((i, sender, f"Owner {i % 7}", i % 3, 0, 1, 0, sender == "Flagged Sender"))
    reqs += [(1000, None, None, None, None, None, None, None), (1001, "Sender A", "Owner 1", -5, 0, 0, 0, None)]
    requests = spark.createDataFrame(
        reqs,
        "request_id long, reporter_name string, owner_name string, urls_removed long, urls_not_indexed long, "
        "urls_no_action long, urls_pending long, from_abuser boolean",
    )
    domains = spark.createDataFrame([(i, f"d{i % 5}.torrent.example") for i in range(0, 400, 3)] + [(None, "x")],
                                    "request_id long, domain string")
    scored = m.abuser_flag_model(requests, domains)
    assert scored.count() == len(reqs)
    assert m.abuser_model_auc(scored) > 0.95
    assert scored.where(F.col("abuse_score").isNull()).count() == 0


def test_abuser_model_scores_in_a_session_that_observed_a_table(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).count()
    assert seen.get["n"] == 3
    # Made-up requests for the test.
    requests = spark.createDataFrame(
        [(i, f"Sender {i % 2}", "Owner", 1, 0, 0, 0, i % 2 == 0) for i in range(20)],
        "request_id long, reporter_name string, owner_name string, urls_removed long, urls_not_indexed long, "
        "urls_no_action long, urls_pending long, from_abuser boolean",
    )
    domains = spark.createDataFrame([(1, "a.example")], "request_id long, domain string")
    scored = m.abuser_flag_model(requests, domains, num_features=1 << 8, max_iter=5)
    assert scored.where(F.col("abuse_score").between(0, 1)).count() == 20


def test_abuser_model_scores_every_row_of_odd_tables(spark, odd):
    scored = m.run_abuser_flag_model(spark, odd)
    n = spark.read.parquet(f"{odd}/takedown_requests.parquet").count()
    assert scored.count() == n
    assert scored.where(F.col("abuse_score").isNull()).count() == 0


def test_domain_model_runs_on_odd_tables(spark, odd):
    out = m.run_learned_domain_category(spark, odd)
    assert out.select("domain").distinct().count() == out.count()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_drift_rule_columns_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    requests = read_table(spark, base, REQUESTS, ["request_id", "request_date"])
    domains = read_table(spark, base, DOMAINS, ["request_id", "domain"])
    assert_same(m.domain_category_drift(requests, domains), duck(base), m.DOMAIN_CATEGORY_DRIFT_SQL, ordered=True)


def test_drift_counts_confident_learned_labels(spark):
    # Made-up requests and domains for the test.
    requests = spark.createDataFrame(
        [(1, "2020-01-03T00:00:00Z"), (2, "2020-01-09T00:00:00Z"), (3, "2020-02-01T00:00:00Z"), (4, "bad")],
        "request_id long, request_date string",
    )
    domains = spark.createDataFrame(
        [(1, "a.example"), (2, "a.example"), (2, "b.torrent.example"), (3, "c.example"), (3, None), (4, "d.example")],
        "request_id long, domain string",
    )
    learned = spark.createDataFrame([("a.example", 0.9), ("c.example", 0.2)], "domain string, confidence double")
    rows = [tuple(r) for r in m.domain_category_drift(requests, domains, learned).collect()]
    assert [r[1:] for r in rows] == [(2, 1, 1, 0.5), (1, 1, 0, 1.0)]


def test_feature_vectors_carry_no_description_of_each_entry(spark, sf001):
    requests, domains = (read_table(spark, sf001, name) for name in (REQUESTS, DOMAINS))
    vectors = m.feature_vectors(m.request_features(requests, domains), 1 << 10)
    assert len(vectors.schema.json()) < 5_000
    assert vectors.count() == requests.count() and vectors.first().features.size > 1 << 10
