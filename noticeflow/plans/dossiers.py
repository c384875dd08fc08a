"""Reports that bring the exports and the web archive together, notice by notice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.functions.categories import categorize
from noticeflow.functions.headers import content_kind, content_type
from noticeflow.functions.validation import COUNTERS
from noticeflow.operators.decode import decode_payloads
from noticeflow.operators.joins import left_join
from noticeflow.plans.frontier import LATEST_CAPTURE_PER_URL_SQL, latest_capture_per_url
from noticeflow.plans.integrity import MERGE_REQUEST_REEXPORTS_SQL, merge_request_reexports, with_stored_position
from noticeflow.plans.targeting import DOMAIN_CATEGORY_SQL
from noticeflow.session import written
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import DOMAINS, REQUESTS, UNACTIONED, WARC_RECORDS, read_table, table_path

# Up to the next white space, angle bracket or quote.
LINK = r"""https?://[^ \t\n\r<>'"]+"""
CHECKS = (*COUNTERS, "listed_urls")


def notice_page_links(spark: SparkSession, records: DataFrame) -> DataFrame:
    """The web addresses in the text of archived pages: ``notice_url, link, captures, first_seen, last_seen``.

    ``captures`` counts the archived responses of a page that hold the link, each once.  Links are kept as they are written.
    Only pages that are text and have an address are decoded.
    """
    ship_package(spark)
    pages = records.where("record_type = 'response' and target_uri is not null")
    pages = pages.where(content_kind(content_type("http_headers")) == "text").select("target_uri", "warc_date", "http_headers", "payload")
    links = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(LINK), F.lit(0))))
    found = decode_payloads(pages).select(F.col("target_uri").alias("notice_url"), "warc_date", links.alias("link"))
    return found.groupBy("notice_url", "link").agg(
        F.count("*").alias("captures"), F.min("warc_date").alias("first_seen"), F.max("warc_date").alias("last_seen"))


def notice_page_changes(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Archived pages whose links differ from the page's version before: which were ``added``, which ``removed``.

    A version is a response of status 200 with text.  A page's versions follow one another by ``warc_date``, then file and place in it.
    Order and repetition of links within a page don't matter, and error pages in between are passed over.  A first version gives no row.

    Versions are put in order day by day.  Only the last one of each day is handed on to the next, so a page captured very often is spread over tasks.
    """
    ship_package(spark)
    pages = records.where("record_type = 'response' and http_status = 200 and target_uri is not null")
    pages = pages.where(content_kind(content_type("http_headers")) == "text").select(
        "warc_file", "record_index", F.col("target_uri").alias("notice_url"), "warc_date", "http_headers", "payload")
    links = F.sort_array(F.array_distinct(F.regexp_extract_all("text", F.lit(LINK), F.lit(0))))
    versions = decode_payloads(pages).where("text is not null").select(
        "warc_file", "record_index", "notice_url", "warc_date", F.col("warc_date").cast("date").alias("day"), links.alias("links"))
    versions = written(spark, versions, "page-versions")

    order, version = ("warc_date", "warc_file", "record_index"), F.struct("warc_date", "links")
    last = versions.groupBy("notice_url", "day").agg(F.max_by(version, F.struct(*order)).alias("last"))
    handed_on = last.select("notice_url", "day", F.lag("last").over(Window.partitionBy("notice_url").orderBy("day")).alias("handed_on"))
    same_day = F.lag(version).over(Window.partitionBy("notice_url", "day").orderBy(*order))
    pairs = versions.withColumn("same_day", same_day).join(handed_on, ["notice_url", "day"]).withColumn("before", F.coalesce("same_day", "handed_on"))
    return pairs.where("links <> before.links").select(
        "warc_file", "record_index", "notice_url", F.col("before.warc_date").alias("previous_date"), F.col("warc_date").alias("changed_date"),
        F.array_except("links", "before.links").alias("added"), F.array_except("before.links", "links").alias("removed"))


def reconcile_url_counters(spark: SparkSession, requests: DataFrame, domains: DataFrame, unactioned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where the counters of requests disagree with the rows they should sum up, and how often: ``(differences, totals)``.

    ``requests`` has one row per request.  Each counter is compared with its sum over the request's distinct rows in
    ``domains``, and ``urls_no_action`` also with the number of distinct URLs in ``unactioned`` (check ``listed_urls``).  Null equals only null.

    ``differences`` has a row for each request and check that differ, ``totals`` one for each check.  Both come from one pass.
    """
    listed = unactioned.where("url <> ''").select("request_id", "url").distinct().groupBy("request_id").agg(F.count("*").alias("listed"))
    summed = domains.distinct().groupBy("request_id").agg(*[F.sum(c).alias(f"sum_{c}") for c in COUNTERS])
    both = requests.select("request_id", *COUNTERS).join(summed, "request_id", "left").join(listed, "request_id", "left")
    sides = {c: (F.col(c), F.col(f"sum_{c}")) for c in COUNTERS} | {"listed_urls": (F.col("urls_no_action"), F.coalesce("listed", F.lit(0)))}
    compared = both.select("request_id", *[
        F.struct(expected.cast("long").alias("expected"), found.cast("long").alias("found")).alias(check) for check, (expected, found) in sides.items()])
    agrees = {check: F.col(f"{check}.expected").eqNullSafe(F.col(f"{check}.found")) for check in CHECKS}
    seen = Observation("counter checks")
    compared = compared.observe(seen, F.count(F.lit(1)).alias("requests"), *[F.count_if(same).alias(check) for check, same in agrees.items()])
    rows = F.array_compact(F.array(*[F.when(~same, F.struct(F.lit(check).alias("check_name"), f"{check}.*")) for check, same in agrees.items()]))
    differences = written(spark, compared.select("request_id", F.inline(rows)), "counter-differences")
    counted = seen.get
    totals = spark.createDataFrame(
        [(check, counted[check], counted["requests"] - counted[check]) for check in CHECKS], "check_name string, agreeing long, differing long")
    return differences, totals


def notice_dossiers(requests: DataFrame, domains: DataFrame, unactioned: DataFrame, records: DataFrame) -> DataFrame:
    """One nested record per request: what it targets, what was left in place, and the latest archived capture of its page.

    ``requests`` has one row per request.  ``domains`` and ``unactioned_urls`` are sorted lists of distinct values, empty if there are none; ``capture`` is null
    if there is none.  Every table is reduced to one row per key before it is joined, so repeated rows change nothing.
    """
    named = domains.where("domain is not null").select("request_id", "domain").distinct()
    named = named.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("domain", categorize("domain").alias("category")))).alias("domains"))
    left = unactioned.where("url is not null").groupBy("request_id").agg(F.sort_array(F.collect_set("url")).alias("unactioned_urls"))
    captures = latest_capture_per_url(records).select(
        F.col("url").alias("notice_url"), F.struct("warc_file", "record_index", "warc_date", "status").alias("capture"))
    joined = left_join(requests.join(named, "request_id", "left").join(left, "request_id", "left"), captures, "notice_url", "request_id")
    return joined.select(
        "request_id", "request_date", "notice_url", "owner_name", "reporter_name",
        F.coalesce("domains", F.array().cast(named.schema["domains"].dataType)).alias("domains"),
        F.coalesce("unactioned_urls", F.array().cast("array<string>")).alias("unactioned_urls"), "capture")


# Jobs over a folder of tables: each takes (spark, base folder).


def _latest_requests(spark: SparkSession, base: str) -> DataFrame:
    return merge_request_reexports(with_stored_position(spark.read.parquet(table_path(base, REQUESTS))))


def run_notice_page_links(spark: SparkSession, base: str) -> DataFrame:
    return notice_page_links(spark, read_table(spark, base, WARC_RECORDS, ["record_type", "target_uri", "warc_date", "http_headers", "payload"]))


def run_notice_page_changes(spark: SparkSession, base: str) -> DataFrame:
    return notice_page_changes(spark, read_table(spark, base, WARC_RECORDS))


def run_reconcile_url_counters(spark: SparkSession, base: str) -> DataFrame:
    return reconcile_url_counters(spark, _latest_requests(spark, base), read_table(spark, base, DOMAINS), read_table(spark, base, UNACTIONED, ["request_id", "url"]))[0]


def run_notice_dossiers(spark: SparkSession, base: str) -> DataFrame:
    records = read_table(spark, base, WARC_RECORDS, ["warc_file", "record_index", "record_type", "warc_date", "target_uri", "http_status"])
    return notice_dossiers(
        _latest_requests(spark, base), read_table(spark, base, DOMAINS, ["request_id", "domain"]), read_table(spark, base, UNACTIONED, ["request_id", "url"]), records)


# Expected-result SQL (DuckDB).
_COUNTER_CHECKS_SQL = " UNION ALL ".join(
    [f"SELECT r.request_id, '{c}' AS check_name, r.{c} AS expected, CAST(d.{c} AS BIGINT) AS found FROM r LEFT JOIN d USING (request_id)" for c in COUNTERS]
    + ["SELECT r.request_id, 'listed_urls', r.urls_no_action, coalesce(u.n, 0) FROM r LEFT JOIN u USING (request_id)"])

RECONCILE_URL_COUNTERS_SQL = f"""
WITH r AS ({MERGE_REQUEST_REEXPORTS_SQL}),
     d AS (SELECT request_id, {', '.join(f'sum({c}) AS {c}' for c in COUNTERS)} FROM (SELECT DISTINCT * FROM takedown_domains) GROUP BY 1),
     u AS (SELECT request_id, count(DISTINCT url) AS n FROM unactioned_urls WHERE url <> '' GROUP BY 1)
SELECT * FROM ({_COUNTER_CHECKS_SQL}) WHERE expected IS DISTINCT FROM found"""

NOTICE_DOSSIERS_SQL = f"""
WITH r AS ({MERGE_REQUEST_REEXPORTS_SQL}), c AS ({LATEST_CAPTURE_PER_URL_SQL}),
     d AS (SELECT request_id, list((domain, category) ORDER BY domain) AS domains
           FROM (SELECT DISTINCT request_id, domain, {DOMAIN_CATEGORY_SQL} AS category FROM takedown_domains WHERE domain IS NOT NULL) GROUP BY 1),
     u AS (SELECT request_id, list(DISTINCT url ORDER BY url) AS urls FROM unactioned_urls WHERE url IS NOT NULL GROUP BY 1)
SELECT r.request_id, r.request_date, r.notice_url, r.owner_name, r.reporter_name, coalesce(domains, []) AS domains, coalesce(urls, []) AS unactioned_urls,
       CASE WHEN c.url IS NOT NULL THEN (c.warc_file, c.record_index, c.warc_date, c.status) END AS capture
FROM r LEFT JOIN d USING (request_id) LEFT JOIN u USING (request_id) LEFT JOIN c ON c.url = r.notice_url"""
