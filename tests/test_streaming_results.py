"""Result tables of streaming jobs, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from noticeflow.streaming import jobs
from noticeflow.streaming.sinks import VersionedTable


def test_a_version_is_one_file_but_the_work_before_it_is_not_one_task(spark, tmp_path):
    rows = spark.range(0, 8, 1, 4).select("id", F.spark_partition_id().alias("task"))
    table = VersionedTable(str(tmp_path / "t"), rows.schema)
    table.write(rows, 0)
    assert len(list(tmp_path.glob("t/*/*.parquet"))) == 1
    assert {r.task for r in table.read(spark).collect()} == {0, 1, 2, 3}


def test_share_counts_each_request_once_whichever_side_comes_last(spark, tmp_path):
    folders = {"r": "request_id long, request_date string", "d": "request_id long, domain string"}
    arrivals = [
        {"r": [(1, "2024-01-05T00:00:00Z"), (2, None), (None, "2024-01-05T00:00:00Z")], "d": [(3, "a.torrent"), (1, "a.torrent"), (None, "x")]},
        {"r": [(3, "2023-12-01T00:00:00Z"), (1, "2024-01-09T00:00:00Z"), (1, "2024-02-01T00:00:00Z")], "d": [(1, "b.torrent"), (1, None), (2, "mega.nz"), (9, "x")]},
    ]
    for rows in arrivals:
        for name, schema in folders.items():
            spark.createDataFrame(rows[name], schema).write.mode("append").parquet(str(tmp_path / name))
        streams = [spark.readStream.schema(schema).parquet(str(tmp_path / name)) for name, schema in folders.items()]
        query = jobs.start_platform_share(*streams, str(tmp_path / "checkpoint"), str(tmp_path / "out"), available_now=True)
        query.awaitTermination()
        # Spark's own aggregation, not a Python call for each request.
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
    jan, feb, dec = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2023, 12, 1)
    assert {(r.month, r.category, r.request_count, r.proportion) for r in jobs.platform_share_result(spark, str(tmp_path / "out")).collect()} == {
        (None, "Cyberlocker/Hosting", 1, 1.0), (dec, "P2P/Torrent", 1, 1.0),
        (jan, "P2P/Torrent", 1, 0.5), (jan, "Unknown", 1, 0.5), (feb, "P2P/Torrent", 1, 0.5), (feb, "Unknown", 1, 0.5)}
