"""Data-quality checks against expected-result SQL and hand-made rows."""

from __future__ import annotations

import pytest

from noticeflow.plans import integrity as q
from tests.oracle import assert_same, duck

CASES = [
    (q.run_quarantine_invalid_requests, q.QUARANTINE_INVALID_REQUESTS_SQL),
    (q.run_merge_request_reexports, q.MERGE_REQUEST_REEXPORTS_SQL),
    (q.run_refresh_request_store, q.REFRESH_REQUEST_STORE_SQL),
    (q.run_duplicate_request_ids, q.DUPLICATE_REQUEST_IDS_SQL),
    (q.run_orphan_domain_rows, q.ORPHAN_DOMAIN_ROWS_SQL),
    (q.run_unsigned_violations, q.UNSIGNED_VIOLATIONS_SQL),
    (q.run_request_date_parse_failures, q.REQUEST_DATE_PARSE_FAILURES_SQL),
    (q.run_domain_request_pairs, q.DOMAIN_REQUEST_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)


DATES = [
    ("2020-02-29T01:02:03Z", True),
    ("2020-02-30T01:02:03Z", False),
    ("2020-02-03T01:02:03.5Z", False),
    ("2020-2-03T01:02:03Z", False),
    (" 2020-02-03T01:02:03Z", False),
    ("2020-02-03 01:02:03Z", False),
    ("2020-02-03T24:00:00Z", False),
    ("2020-02-03T23:59:60Z", False),
    ("0000-01-01T00:00:00Z", False),
    ("", False),
]


def test_strict_dates(spark):
    from noticeflow.functions.dates import parse_strict_ts

    df = spark.createDataFrame([(d,) for d, _ in DATES], "d string")
    got = [r[0] is not None for r in df.select(parse_strict_ts("d")).collect()]
    assert got == [ok for _, ok in DATES]


def test_quarantine_law(spark, odd):
    from noticeflow.session import fresh_dir
    from noticeflow.sources.tables import read_table

    requests = read_table(spark, odd, "takedown_requests")
    typed, quarantined = q.split_requests(spark, requests, fresh_dir(spark, "split"))
    assert typed.count() + quarantined.count() == requests.count()
    assert quarantined.where("bad_column IS NULL").count() == 0
    assert typed.schema["request_ts"].dataType.typeName() == "timestamp_ntz"


def test_upsert_replaces_by_id(spark, tmp_path):
    rows = [(1, "2020-01-01T00:00:00Z", "u", 1, "o", 1, "r", 5, 0, 0, 0, False)]
    later = [(1, "2020-01-01T00:00:00Z", "u", 1, "o", 1, "r", 7, 0, 0, 0, False),
             (2, None, None, None, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, q.RAW_REQUEST_SCHEMA).write.parquet(str(tmp_path / "a"))
    spark.createDataFrame(later, q.RAW_REQUEST_SCHEMA).write.parquet(str(tmp_path / "b"))
    first = q.with_stored_position(spark.read.parquet(str(tmp_path / "a")), 0)
    second = q.with_stored_position(spark.read.parquet(str(tmp_path / "b")), 1)
    merged = {r.request_id: r.urls_removed for r in q.upsert_requests(first, second).collect()}
    assert merged == {1: 7, 2: None}
