"""Values that are easy to get wrong: odd charsets, line ends in dates, empty strings, other time zones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from noticeflow.functions.dates import parse_strict_ts
from noticeflow.plans import targeting
from noticeflow.plans.approx import approx_distinct
from noticeflow.sources import warc
from noticeflow.streaming import jobs


def test_a_date_with_a_line_end_is_invalid(spark):
    frame = spark.createDataFrame([("2020-01-02T03:04:05Z",), ("2020-01-02T03:04:05Z\n",)], "d string")
    assert [r[0] is None for r in frame.select(parse_strict_ts("d")).collect()] == [False, True]


def test_sketches_count_the_empty_string(spark):
    frame = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "v string")
    assert frame.agg(approx_distinct("v")).first()[0] == 2


def test_a_python_classifier_is_sent_to_the_executors(spark, sf001, monkeypatch):
    sent = []
    monkeypatch.setattr(targeting, "ship_package", sent.append)
    targeting.run_custom_classifier_share(spark, sf001)
    assert sent == [spark]


@pytest.mark.parametrize("path", ["/a/b, c[1] d", "file:/a/b, c[1] d", "file:///a/b, c[1] d"])
def test_local_paths_may_hold_any_character(path):
    assert warc.filesystem(path)[1] == "/a/b, c[1] d"


def test_a_month_stays_open_until_the_allowance_after_its_end(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    try:
        # The 3rd of October comes after the 20th and still counts; August is closed by then.
        batches = [["2017-08-05", "2017-10-20"], ["2017-10-03", "2017-08-06"], ["2018-03-01"], ["2018-03-02"]]
        for k, dates in enumerate(batches):
            spark.createDataFrame([(f"{d}T00:00:00Z",) for d in dates], "request_date string").coalesce(1).write.parquet(f"{tmp_path}/in/{k}")
            stream = spark.readStream.schema("request_date string").parquet(f"{tmp_path}/in/*")
            query = jobs.start_monthly_volume_watermarked(stream, f"{tmp_path}/checkpoint", f"{tmp_path}/out", available_now=True)
            query.awaitTermination()
        rows = jobs.monthly_volume_result(spark, f"{tmp_path}/out").select(F.col("month").cast("string"), "request_count").collect()
        assert {tuple(r) for r in rows} == {("2017-08-01 00:00:00", 1), ("2017-10-01 00:00:00", 2)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
