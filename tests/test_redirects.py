"""Redirects of notice pages end where following them one by one ends."""

from __future__ import annotations

import os

from noticeflow.plans import frontier
from tests.oracle import assert_same, duck


def test_redirects_match_sql(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same(frontier.run_notice_redirects(spark, base), duck(base), frontier.NOTICE_REDIRECTS_SQL)


def test_circles_long_chains_and_shared_ends(spark):
    urls = spark.createDataFrame([("http://a",), ("http://c0",), ("http://d0",), ("http://x",), ("http://x",), ("ftp://y",), (None,)], "notice_url string")
    rows = [("http://a", 301, "http://a"), ("http://x", 300, "http://z")]
    rows += [(f"http://c{k}", 302, f"http://c{k + 1}") for k in range(10)] + [(f"http://d{k}", 302, f"http://d{k + 1}") for k in range(11)]
    found = frontier.notice_redirects(urls, spark.createDataFrame(rows, "url string, status int, location string"))
    assert sorted(map(tuple, found.collect())) == [
        ("http://a", "too_many_redirects", 10, None), ("http://c0", "reached", 10, "http://c10"),
        ("http://d0", "too_many_redirects", 10, None), ("http://x", "reached", 0, "http://x")]
    assert {tuple(r) for r in frontier.redirect_targets(found).collect()} == {("http://c10", 1), ("http://x", 1)}
