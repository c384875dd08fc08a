"""Frontier, ledger and capture coverage against expected-result SQL and small cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from noticeflow.operators.joins import left_join
from noticeflow.plans import frontier as f
from noticeflow.sources.ledger import Ledger, clean_ledger
from tests.oracle import assert_same, duck

CASES = [
    (f.run_notice_url_validity, f.NOTICE_URL_VALIDITY_SQL),
    (f.run_clean_ledger, f.CLEAN_LEDGER_SQL),
    (f.run_pending_urls, f.PENDING_URLS_SQL),
    (f.run_frontier_stats, f.FRONTIER_STATS_SQL),
    (f.run_remaining_estimate, f.REMAINING_ESTIMATE_SQL),
    (f.run_unactioned_url_frontier, f.UNACTIONED_URL_FRONTIER_SQL),
    (f.run_ledger_without_archive, f.LEDGER_WITHOUT_ARCHIVE_SQL),
    (f.run_latest_capture_per_url, f.LATEST_CAPTURE_PER_URL_SQL),
    (f.run_notice_capture_coverage, f.NOTICE_CAPTURE_COVERAGE_SQL),
    (f.run_notice_capture_lag, f.NOTICE_CAPTURE_LAG_SQL),
    (f.run_capture_status_by_category, f.CAPTURE_STATUS_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)


def test_validity_and_ledger_exactness(spark):
    urls = spark.createDataFrame(
        [(None,), ("",), ("ftp://a",), ("HTTP://a",), (" http://a",), ("http://",), ("http://a/1",), ("http://a/1/",)],
        "notice_url string",
    )
    ledger = clean_ledger(spark.createDataFrame([("\thttp://a/1 \r",), ("  ",), ("　",)], "line string"))
    assert [r.url for r in ledger.collect()] == ["http://a/1"]
    pending = sorted(r.url for r in f.pending_urls(urls, ledger).collect())
    assert pending == ["http://", "http://a/1/"]
    stats = f.frontier_stats(urls, ledger).first()
    assert (stats.urls_read, stats.invalid, stats.completed, stats.queued) == (8, 5, 1, 2)


def test_ledger_folder_appends(spark, tmp_path):
    led = Ledger(str(tmp_path / "ledger"), seed=spark.createDataFrame([(" http://a/1",)], "line string"))
    assert led.completed(spark).count() == 1
    led.append(spark.createDataFrame([("http://a/2",), ("http://a/1",)], "url string"))
    led.append(spark.createDataFrame([("http://a/3",)], "url string"))
    assert sorted(r.url for r in led.completed(spark).collect()) == ["http://a/1", "http://a/2", "http://a/3"]


def test_capture_lag_percentiles_and_odd_rows(spark):
    # Made-up notices: ten captured a whole number of days later, one
    # captured before its notice, one never captured, one with a bad date.
    reqs = [(i, f"http://n/{i}", "2020-01-01T00:00:00Z") for i in range(1, 11)]
    reqs += [(11, "http://n/11", "2020-01-05T12:00:00Z"), (12, "http://n/12", "2020-01-02T00:00:00Z"),
             (13, "http://n/1", "2020-13-01T00:00:00Z"), (1, "http://n/1", "2020-01-01T00:00:00Z")]
    requests = spark.createDataFrame(reqs, "request_id long, notice_url string, request_date string")
    recs = [("response", f"2020-01-{1 + i:02d} 00:00:00", f"http://n/{i}") for i in range(1, 11)]
    recs += [("response", "2020-01-05 00:00:00", "http://n/11"), ("request", "2019-01-01 00:00:00", "http://n/12"),
             ("response", "2020-03-01 00:00:00", "http://n/1")]
    records = spark.createDataFrame(recs, "record_type string, warc_date string, target_uri string").selectExpr(
        "record_type", "cast(warc_date as timestamp_ntz) AS warc_date", "target_uri"
    )
    row = f.notice_capture_lag(requests, records).first()
    assert (row.notices, row.captured, row.captured_before_notice) == (12, 11, 1)
    assert row.p50_lag_days == 5.0 and row.p90_lag_days == 9.0 and row.p99_lag_days == 10.0


def test_rows_without_a_key_are_spread(spark):
    left = spark.range(0, 4000, 1, 4).selectExpr("id", "if(id % 4 = 0, string(id), null) AS url")
    right = spark.createDataFrame([("0", "a"), ("8", "b")], "url string, found string").hint("merge")
    joined = left_join(left, right, "url", "id")
    assert joined.columns == ["url", "id", "found"] and joined.count() == 4000
    assert {(r.id, r.found) for r in joined.where("found is not null").collect()} == {(0, "a"), (8, "b")}
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = joined.where("url is null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 1000
