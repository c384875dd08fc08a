"""Bounded-memory approximate reports.

Distinct counts use theta sketches (``theta_sketch_agg``): each group keeps
at most ``2**lg_nominal_entries`` hashes, so memory per group is bounded no
matter how many requests it holds, and partial sketches merge across tasks
before the shuffle.  A theta sketch is exact while a group has fewer distinct
values than its nominal size; above that the relative standard error is
about ``1 / sqrt(2**lg_nominal_entries)`` (0.8% at the default 14).

Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary) with a rank
error of at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions.categories import categorize
from noticeflow.functions.dates import request_month
from noticeflow.operators.aggregates import share_of_group, top_n
from noticeflow.plans.targeting import categorized_pairs
from noticeflow.sources.tables import DOMAINS, REQUESTS, read_table

LG_NOMINAL_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, lg_nominal_entries: int = LG_NOMINAL_ENTRIES) -> Column:
    """Estimated distinct non-null values of ``c``, as a bigint."""
    c = F.col(c) if isinstance(c, str) else c
    c = F.concat(F.lit("="), c.cast("string"))  # sketches skip empty strings
    return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nominal_entries))).cast("bigint")


def approx_monthly_distinct_requests(requests: DataFrame) -> DataFrame:
    return (
        requests.select(request_month("request_date").alias("month"), "request_id")
        .groupBy("month")
        .agg(approx_distinct("request_id").alias("distinct_requests"))
        .orderBy(F.asc_nulls_first("month"))
    )


def approx_top_reporters(requests: DataFrame, n: int = 25) -> DataFrame:
    """Top reporters by estimated distinct requests; a null id counts as a value."""
    ids = F.coalesce(F.col("request_id").cast("string"), F.lit("\u0000null"))
    counts = requests.groupBy("reporter_name").agg(approx_distinct(ids).alias("request_count"))
    return top_n(counts, "request_count", ["reporter_name"], n)


def approx_platform_share(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Monthly category shares from sketched distinct counts of the pairs."""
    cells = (
        categorized_pairs(requests, domains)
        .groupBy("month", "category")
        .agg(approx_distinct("request_id").alias("request_count"))
    )
    return cells.withColumn("proportion", share_of_group("request_count", ["month"])).orderBy(
        F.asc_nulls_first("month"), F.asc("category")
    )


def approx_distinct_domains_by_category(domains: DataFrame) -> DataFrame:
    return (
        domains.select("domain", categorize("domain").alias("category"))
        .groupBy("category")
        .agg(approx_distinct("domain").alias("distinct_domains"), F.count(F.lit(1)).alias("rows"))
    )


def urls_removed_quantiles(requests: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of urls_removed per month."""
    q = F.percentile_approx("urls_removed", [0.5, 0.9, 0.99], accuracy)
    return (
        requests.select(request_month("request_date").alias("month"), "urls_removed")
        .groupBy("month")
        .agg(F.count("urls_removed").alias("values"), q.alias("q"))
        .select(
            "month",
            "values",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
        .orderBy(F.asc_nulls_first("month"))
    )


# Jobs over a folder of tables: each takes (spark, base folder).


def run_approx_monthly_distinct_requests(spark: SparkSession, base: str) -> DataFrame:
    return approx_monthly_distinct_requests(read_table(spark, base, REQUESTS, ["request_date", "request_id"]))


def run_approx_top_reporters(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_reporters(read_table(spark, base, REQUESTS, ["reporter_name", "request_id"]))


def run_approx_platform_share(spark: SparkSession, base: str) -> DataFrame:
    return approx_platform_share(
        read_table(spark, base, REQUESTS, ["request_id", "request_date"]),
        read_table(spark, base, DOMAINS, ["request_id", "domain"]),
    )


def run_approx_distinct_domains_by_category(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_domains_by_category(read_table(spark, base, DOMAINS, ["domain"]))


def run_urls_removed_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return urls_removed_quantiles(read_table(spark, base, REQUESTS, ["request_date", "urls_removed"]))
