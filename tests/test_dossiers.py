"""Reports across tables match SQL or a plain Python search over the same rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from noticeflow.plans import dossiers, frontier
from tests.oracle import assert_same, duck


def test_links_of_made_up_pages(spark):
    # Pages made up for the test.
    headers = [("Content-Type", "text/html")]
    pages = [b"<a href='http://a.example/x'>http://a.example/x</a> HTTP://b.example https:// http://c.example?q=\"", b"http://a.example/x", b"no links"]
    rows = [("response", "u", None, headers, page) for page in pages] + [("response", None, None, headers, pages[1]), ("request", "u", None, headers, pages[1])]
    frame = spark.createDataFrame(rows, "record_type string, target_uri string, warc_date timestamp_ntz, http_headers array<struct<name:string,value:string>>, payload binary")
    found = {(r.link, r.captures) for r in dossiers.notice_page_links(spark, frame).collect()}
    assert found == {("http://a.example/x", 2), ("http://c.example?q=", 1)}


def test_changes_of_made_up_pages(spark):
    # Captures of two pages, made up for the test: on one day, on later days, with an error page and an image in between.
    html, image = [("Content-Type", "text/html")], [("Content-Type", "image/png")]
    captures = [
        ("u", "2024-01-01T10:00:00", 200, html, b"http://a http://b"), ("u", "2024-01-01T11:00:00", 200, html, b"http://b http://a http://a"),
        ("u", "2024-01-01T12:00:00", 200, html, b"http://b"), ("u", "2024-01-02T00:00:00", 503, html, b"http://z"), ("u", "2024-01-03T00:00:00", 200, image, b""),
        ("u", "2024-01-05T00:00:00", 200, html, b"http://b http://c http://C"), ("u", "2024-01-05T00:00:00", 200, html, b""), ("v", "2024-01-01T10:00:00", 200, html, b"http://a"),
    ]
    rows = [("f", k, "response", uri, dt.datetime.fromisoformat(date), status, headers, page) for k, (uri, date, status, headers, page) in enumerate(captures)]
    frame = spark.createDataFrame(rows, "warc_file string, record_index long, record_type string, target_uri string, warc_date timestamp_ntz, http_status int, "
                                        "http_headers array<struct<name:string,value:string>>, payload binary")
    found = {r.record_index: (r.previous_date.day, r.added, r.removed) for r in dossiers.notice_page_changes(spark, frame).collect()}
    assert found == {2: (1, [], ["http://a"]), 5: (1, ["http://C", "http://c"], []), 6: (5, [], ["http://C", "http://b", "http://c"])}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_counters(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(dossiers.run_reconcile_url_counters(spark, base), duck(base), dossiers.RECONCILE_URL_COUNTERS_SQL)


def test_counter_totals(spark):
    schema = "request_id long, urls_removed long, urls_not_indexed long, urls_no_action long, urls_pending long"
    requests = spark.createDataFrame([(1, 5, 0, 2, None), (2, None, 1, 0, 0), (3, 1, 1, 1, 1)], schema)
    domains = spark.createDataFrame([(1, "a", 2, 0, 1, None), (1, "b", 3, 0, 1, None), (1, "b", 3, 0, 1, None), (2, "a", 7, 1, 0, 0), (None, "a", 1, 1, 1, 1)],
                                    "request_id long, domain string, urls_removed long, urls_not_indexed long, urls_no_action long, urls_pending long")
    urls = spark.createDataFrame([(1, "x"), (1, "y"), (1, "y"), (1, ""), (3, None)], "request_id long, url string")
    differences, totals = dossiers.reconcile_url_counters(spark, requests, domains, urls)
    assert sorted(map(tuple, differences.collect()), key=str) == sorted(
        [(2, "urls_removed", None, 7), *[(3, c, 1, None) for c in dossiers.COUNTERS], (3, "listed_urls", 1, 0)], key=str)
    assert {r.check_name: (r.agreeing, r.differing) for r in totals.collect()} == {
        "urls_removed": (1, 2), "urls_not_indexed": (2, 1), "urls_no_action": (2, 1), "urls_pending": (2, 1), "listed_urls": (2, 1)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_dossiers(spark, request, folder):
    base = request.getfixturevalue(folder)
    plain = lambda v: tuple(plain(x) for x in (v.values() if isinstance(v, dict) else v)) if isinstance(v, (list, tuple, dict)) else v
    rows = [plain(r) for r in dossiers.run_notice_dossiers(spark, base).collect()]
    want = [plain(r) for r in duck(base).execute(dossiers.NOTICE_DOSSIERS_SQL).fetchall()]
    assert sorted(rows, key=str) == sorted(want, key=str) and any(r[5] for r in rows) and any(r[7] for r in rows)


def test_redirect_targets(spark, sf01):
    assert_same(frontier.run_redirect_targets(spark, sf01), duck(sf01), frontier.REDIRECT_TARGETS_SQL)
