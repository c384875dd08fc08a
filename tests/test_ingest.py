"""Export ingest: typed output, refusal of invalid tables, CSV parsing rules."""

from __future__ import annotations

import datetime as dt

import pytest

from noticeflow.plans import ingest
from noticeflow.plans.integrity import UNSIGNED_VIOLATIONS_SQL, REQUEST_DATE_PARSE_FAILURES_SQL
from noticeflow.session import fresh_dir
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_validity(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck(base)
    bad = {t: n for t, _, n in con.execute(
        f"SELECT table_name, column_name, violations FROM ({UNSIGNED_VIOLATIONS_SQL}) WHERE violations > 0"
    ).fetchall()}
    dates_bad = con.execute(f"SELECT count(*) FROM ({REQUEST_DATE_PARSE_FAILURES_SQL})").fetchone()[0]
    if dates_bad:
        bad["takedown_requests"] = 1
    got = {r.table_name: (r.ok, r.rows_written) for r in ingest.run_ingest_takedown_exports(spark, base).collect()}
    for table in ingest.EXPORTS:
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        assert got[table] == ((False, None) if table in bad else (True, rows)), table


def test_valid_export_is_typed(spark, sf001):
    from noticeflow.sources.tables import read_table

    clean = read_table(spark, sf001, "takedown_requests").where(
        "request_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$' "
        "AND coalesce(urls_removed, 0) >= 0 AND coalesce(urls_pending, 0) >= 0 "
        "AND coalesce(urls_not_indexed, 0) >= 0 AND coalesce(urls_no_action, 0) >= 0"
        " AND substr(request_date, 6, 5) <> '02-30'"
    )
    out = fresh_dir(spark, "typed")
    results = ingest.ingest_exports(spark, {"takedown_requests": clean}, out, compression="snappy")
    assert results[0].ok, results[0].error
    typed = spark.read.parquet(results[0].path)
    assert typed.schema["request_ts"].dataType.typeName() == "timestamp_ntz"
    assert typed.count() == clean.count()


def test_one_bad_export_does_not_stop_others(spark, tmp_path):
    # Two tiny exports made up for the test: one with a negative counter.
    good = spark.createDataFrame([(1, "a.example", "https://a.example/", True)],
                                 "request_id long, domain string, url string, from_abuser boolean")
    bad = spark.createDataFrame([(1, "a.example", -1, 0, 0, 0, False)],
                                "request_id long, domain string, urls_removed long, urls_not_indexed long, "
                                "urls_no_action long, urls_pending long, from_abuser boolean")
    out = str(tmp_path / "out")
    with pytest.raises(ingest.IngestFailed) as err:
        ingest.ingest_exports(spark, {"takedown_domains": bad, "unactioned_urls": good}, out, fail_on_error=True)
    status = {r.table_name: r.ok for r in err.value.results}
    assert status == {"takedown_domains": False, "unactioned_urls": True}
    assert not (tmp_path / "out" / "takedown_domains").exists()
    assert spark.read.parquet(str(tmp_path / "out" / "unactioned_urls")).count() == 1


HEADER = ("Request ID,Date,Lumen URL,Copyright owner ID,Copyright owner name,Reporting organization ID,"
          "Reporting organization name,URLs removed,URLs that were not in Google's search index,"
          "URLs for which we took no action,URLs pending review,From Abuser\n")


def _csv(tmp_path, body: str) -> str:
    path = tmp_path / "requests.csv"
    path.write_text(HEADER + body, encoding="utf-8")
    return str(path)
