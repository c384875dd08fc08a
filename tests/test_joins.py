"""Joins of domain rows to request rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from noticeflow.operators import joins
from noticeflow.plans.targeting import domain_first_seen


def test_tasks_of_a_large_join_stay_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    # Made-up notices for the test: each names three domains, some lack an id, and one was exported twice.
    ids = F.when(F.col("id") % 10 != 0, F.col("id"))
    requests = spark.range(1000).select(ids.alias("request_id"), F.lit("2020-01-03T00:00:00Z").alias("request_date"))
    requests = requests.unionByName(requests.where("request_id = 1"))
    domains = spark.range(3000).select(F.when(F.col("id") % 10 != 0, F.col("id") % 1000).alias("request_id"), F.concat(F.lit("d"), F.floor(F.col("id") / 1000)).alias("domain"))
    pairs = joins.join_in_small_tasks(domains, requests)
    assert pairs.count() == 2703
    held = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 20 and max(r["count"] for r in held) < 300
    assert {(r.domain, r.request_count) for r in domain_first_seen(requests, domains).collect()} == {("d0", 900), ("d1", 900), ("d2", 900)}
