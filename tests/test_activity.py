"""Campaigns and the count cube match SQL, and made-up cases at their edges."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from noticeflow.operators import joins
from noticeflow.plans import activity
from tests.oracle import assert_same, duck

CASES = [
    (activity.run_takedown_campaigns, activity.TAKEDOWN_CAMPAIGNS_SQL),
    (activity.run_takedown_cube, activity.TAKEDOWN_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)


def _tables(spark, notices):
    requests = spark.createDataFrame([(i, date, name) for i, date, name, _ in notices], "request_id long, request_date string, reporter_name string")
    domains = spark.createDataFrame([(i, domain) for i, _, _, domain in notices], "request_id long, domain string").distinct()
    return requests, domains


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_a_campaign_breaks_just_after_the_gap(spark, zone):
    # Notices made up for the test.  The second pair lies exactly two days apart, across a change of clocks.
    notices = [
        (1, "2021-03-13T02:30:00Z", "R", "a"), (2, "2021-03-15T02:30:00Z", "R", "a"), (3, "2021-03-17T02:30:01Z", "R", "a"),
        (4, "2021-03-13T00:00:00Z", "S", "a"), (5, None, "R", "a"), (6, "2021-03-14T00:00:00Z", None, "a"), (7, "2021-03-14T00:00:00Z", "R", ""),
        (8, "1969-12-31T23:59:59Z", "R", "a"), (9, "1970-01-01T00:00:00Z", "R", "a"),
        # One request exported with two dates counts once.
        (2, "2021-03-14T02:30:00Z", "R", "a"),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {tuple(r) for r in activity.takedown_campaigns(*_tables(spark, notices), gap_days=2).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    at = dt.datetime.fromisoformat
    assert found == {
        ("R", "a", at("2021-03-13T02:30:00"), at("2021-03-15T02:30:00"), 2),
        ("R", "a", at("2021-03-17T02:30:01"), at("2021-03-17T02:30:01"), 1),
        ("S", "a", at("2021-03-13T00:00:00"), at("2021-03-13T00:00:00"), 1),
        ("R", "a", at("1969-12-31T23:59:59"), at("1970-01-01T00:00:00"), 2),
    }


@pytest.mark.parametrize("rows_per_task", [joins.ROWS_PER_TASK, 2])
def test_a_request_counts_once_in_each_of_its_campaigns(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    # Exports made up for the test: request 1 came with five dates, and its rows are repeated.
    dates = ["2021-01-01T00:00:00Z", "2021-01-02T00:00:00Z", "2021-01-25T00:00:00Z", "2021-02-20T00:00:00Z", "2021-06-01T00:00:00Z"]
    notices = [(1, date, "R", "a") for date in dates] + [(2, "2021-02-25T00:00:00Z", "R", "a"), (None, dates[0], "R", "a"), (3, dates[0], "R", None)]
    requests, domains = _tables(spark, notices)
    found = {tuple(r) for r in activity.takedown_campaigns(requests.union(requests), domains.union(domains)).collect()}
    at = dt.datetime.fromisoformat
    assert found == {("R", "a", at("2021-01-01"), at("2021-02-25"), 2), ("R", "a", at("2021-06-01"), at("2021-06-01"), 1)}


def test_requests_are_shuffled_only_to_find_their_domains(spark, capsys, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    notices = [(1, "2021-01-01T00:00:00Z", "R", "a"), (2, "2021-01-01T00:00:00Z", "R", "a")]
    activity.takedown_campaigns(*_tables(spark, notices)).explain()
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    assert len([k for k in keys if k.startswith("request_id#") and "domain#" not in k]) == 2
    assert not [k for k in keys if "request_id#" in k and "reporter_name#" in k]


def test_a_null_group_is_not_a_subtotal(spark):
    notices = [(1, "2021-01-01T00:00:00Z", None, "a"), (1, "2021-01-01T00:00:00Z", None, "x.torrent"), (2, "bad", "R", None)]
    found = {(r.level, r.year, r.category, r.reporter_name): (r.request_count, r.domain_count) for r in activity.takedown_cube(*_tables(spark, notices)).collect()}
    assert found["", None, None, None] == (2, 2)
    assert found["year", None, None, None] == (1, 0) and found["year", 2021, None, None] == (1, 2)
    assert found["reporter_name", None, None, None] == (1, 2)
    assert found["category", None, "P2P/Torrent", None] == (1, 1) and found["category", None, "Unknown", None] == (1, 0)


def test_only_counts_are_shuffled_after_rows_are_set_in_every_level(spark, capsys):
    activity.takedown_cube(*_tables(spark, [(1, "2021-01-01T00:00:00Z", "R", "a")])).explain()
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    assert keys and not [k for k in keys if "level#" in k and ("domain#" in k or "request_id#" in k)]
