"""What a crawl of the notice URLs still has to fetch, and what it already holds.

The frontier is every fetchable notice URL that is not in the resume ledger.
Comparisons with the ledger are exact string matches (``left_anti`` joins):
both sides grow with the data, so they are shuffle joins that adaptive
execution may turn into broadcasts once a side is measured small.

Single-row summaries are one aggregation with conditional counts; several
figures from different tables are combined by a union and one more
aggregation rather than a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions.dates import days_between, month_start, parse_strict_ts
from noticeflow.functions.categories import categorize
from noticeflow.functions.urls import URL_KINDS, is_fetchable, url_kind
from noticeflow.operators.aggregates import share_of_group
from noticeflow.operators.joins import align_key, left_join
from noticeflow.plans.targeting import DOMAIN_CATEGORY_SQL
from noticeflow.sources.ledger import clean_ledger
from noticeflow.sources.tables import DOMAINS, LEDGER, REQUESTS, UNACTIONED, WARC_RECORDS, read_table


def notice_url_validity(requests: DataFrame, url_col: str = "notice_url") -> DataFrame:
    """Rows and distinct URLs of each kind; all four kinds always present.

    Rows are first reduced to (kind, url) counts, so the final one-row
    aggregation only sees distinct URLs.
    """
    per_url = (
        requests.select(url_kind(url_col).alias("kind"), F.col(url_col).alias("url"))
        .groupBy("kind", "url")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    figures = []
    for k in URL_KINDS:
        figures.append(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"{k}_rows"))
        figures.append(F.count(F.when((F.col("kind") == k) & F.col("url").isNotNull(), 1)).alias(f"{k}_urls"))
    summary = per_url.agg(*figures)
    rows = [
        F.struct(
            F.lit(k).alias("kind"),
            F.col(f"{k}_rows").cast("bigint").alias("row_count"),
            F.col(f"{k}_urls").cast("bigint").alias("distinct_urls"),
        )
        for k in URL_KINDS
    ]
    return summary.select(F.inline(F.array(*rows)))


def fetchable_urls(df: DataFrame, url_col: str) -> DataFrame:
    """Fetchable values of ``url_col`` as column ``url``, one row per input row."""
    return df.select(F.col(url_col).alias("url")).where(is_fetchable("url"))


def pending_urls(requests: DataFrame, completed: DataFrame, url_col: str = "notice_url") -> DataFrame:
    """Fetchable URLs not in the ledger, one row per input row (repeats kept)."""
    return fetchable_urls(requests, url_col).join(completed, "url", "left_anti")


def frontier(urls: DataFrame, completed: DataFrame, url_col: str = "url") -> DataFrame:
    """Distinct fetchable URLs not in the ledger."""
    return fetchable_urls(urls, url_col).distinct().join(completed, "url", "left_anti")


def marked_urls(requests: DataFrame, completed: DataFrame, url_col: str = "notice_url") -> DataFrame:
    """Each URL once, null included: the rows that hold it, and whether it is completed (true or null)."""
    marked = completed.select("url", F.lit(True).alias("_done"))
    # One row per address before the join, as null and other repeated values would all meet in one task.
    return requests.groupBy(F.col(url_col).alias("url")).agg(F.count(F.lit(1)).alias("_n")).join(marked, "url", "left")


def frontier_stats(requests: DataFrame, completed: DataFrame | None = None, url_col: str = "notice_url") -> DataFrame:
    """URLs read, skipped as invalid, skipped as completed, queued (and distinct).

    Without ``completed``, ``requests`` are what :func:`marked_urls` returned.
    """
    urls = requests if completed is None else marked_urls(requests, completed, url_col)
    valid = is_fetchable("url")
    queued = valid & F.col("_done").isNull()
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0).cast("bigint"))
    return urls.agg(
        rows(F.lit(True)).alias("urls_read"),
        rows(~valid).alias("invalid"),
        rows(valid & F.col("_done")).alias("completed"),
        rows(queued).alias("queued"),
        F.count_if(queued).alias("distinct_queued"),
    )


def remaining_estimate(requests: DataFrame, completed: DataFrame) -> DataFrame:
    """Input rows minus ledger size, floored at 0, as shown before a crawl."""
    sizes = requests.agg(F.count(F.lit(1)).alias("n")).select(F.lit("input").alias("what"), "n").unionByName(
        completed.agg(F.count(F.lit(1)).alias("n")).select(F.lit("ledger").alias("what"), "n")
    )
    both = sizes.agg(
        F.sum(F.when(F.col("what") == "input", F.col("n"))).alias("input_rows"),
        F.sum(F.when(F.col("what") == "ledger", F.col("n"))).alias("ledger_size"),
    )
    return both.select(
        "input_rows",
        "ledger_size",
        F.greatest(F.col("input_rows") - F.col("ledger_size"), F.lit(0)).alias("remaining"),
    )


def response_captures(records: DataFrame) -> DataFrame:
    """Per target URL: response captures and the latest capture's details.

    Latest means greatest ``warc_date``, then ``warc_file``, then
    ``record_index``.  One aggregation, partial per task before the shuffle.
    """
    order = F.struct("warc_date", "warc_file", "record_index")
    latest = F.max_by(F.struct("warc_file", "record_index", "warc_date", "http_status"), order)
    return (
        records.where((F.col("record_type") == "response") & F.col("target_uri").isNotNull())
        .groupBy(F.col("target_uri").alias("url"))
        .agg(F.count(F.lit(1)).alias("captures"), latest.alias("latest"))
    )


def latest_capture_per_url(records: DataFrame) -> DataFrame:
    """The most recent archived response of each target URL."""
    return response_captures(records).select(
        "url",
        "latest.warc_file",
        "latest.record_index",
        "latest.warc_date",
        F.col("latest.http_status").alias("status"),
        "captures",
    )


def notice_capture_coverage(requests: DataFrame, records: DataFrame, url_col: str = "notice_url") -> DataFrame:
    """For each distinct fetchable notice URL: captures and latest status."""
    urls = fetchable_urls(requests, url_col).distinct()
    caps = response_captures(records)
    return urls.join(caps, "url", "left").select(
        "url",
        F.coalesce(F.col("captures"), F.lit(0)).cast("bigint").alias("captures"),
        F.col("latest.http_status").alias("latest_status"),
    )


def notice_capture_lag(
    requests: DataFrame, records: DataFrame, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Per month of the notice date: how long notice pages took to be archived.

    Each distinct (request id, notice URL, date) with a valid date counts
    once.  Its lag is the time from the notice date to the earliest archived
    response for its notice URL, in days; both are zone-less UTC wall-clock
    times, so the session time zone plays no part.  Per month: notices,
    notices with a capture, captures dated before the notice, and the
    ``percentiles`` of the lag over captured notices.

    The earliest capture per URL is a partial aggregation; the join to the
    notices is a shuffle join on the URL.  Percentiles use
    ``percentile_approx``, whose memory per month is bounded by ``accuracy``
    however many notices a month holds (rank error at most 1/``accuracy``).
    """
    notices = (
        requests.select("request_id", F.col("notice_url").alias("url"), parse_strict_ts("request_date").alias("ts"))
        .where(F.col("ts").isNotNull())
        .distinct()
    )
    first = (
        records.where((F.col("record_type") == "response") & F.col("target_uri").isNotNull())
        .groupBy(F.col("target_uri").alias("url"))
        .agg(F.min("warc_date").alias("first_capture"))
    )
    lag = days_between("ts", "first_capture")
    joined = left_join(notices, first, "url", "request_id").select(month_start("ts").alias("month"), lag.alias("lag_days"))
    quantiles = F.percentile_approx("lag_days", list(percentiles), accuracy)
    summary = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count("lag_days").alias("captured"),
        F.count_if(F.col("lag_days") < 0).alias("captured_before_notice"),
        quantiles.alias("q"),
    )
    names = [f"p{round(p * 100):02d}_lag_days" for p in percentiles]
    return summary.select(
        "month", "notices", "captured", "captured_before_notice", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    ).orderBy("month")


def capture_status_by_category(requests: DataFrame, domains: DataFrame, records: DataFrame) -> DataFrame:
    """HTTP status of archived notice pages, per platform category of the notice.

    A request falls in every category its domain rows touch.  Its status is
    that of the latest archived response for its notice URL, or null when
    the page has no archived response.  Per (category, status): distinct
    requests, and their share of the category's total.

    Every input is reduced before the joins: distinct (request, category)
    pairs, distinct (request, notice URL) pairs and one row per archived URL;
    the joins are shuffle joins on the URL and on the request id.
    """
    cats = domains.select("request_id", categorize("domain").alias("category")).where(
        F.col("request_id").isNotNull()
    ).distinct()
    notices = requests.select("request_id", F.col("notice_url").alias("url")).distinct()
    status = response_captures(records).select("url", F.col("latest.http_status").alias("status"))
    per_request = left_join(notices, status, "url", "request_id").select("request_id", "status")
    cats = align_key(cats, per_request, "request_id")
    cells = (
        cats.join(per_request, "request_id", "inner")
        .select("request_id", "category", "status")
        .distinct()
        .groupBy("category", "status")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    return cells.withColumn("share", share_of_group("request_count", ["category"])).orderBy(
        "category", F.asc_nulls_first("status")
    )


def ledger_without_archive(completed: DataFrame, records: DataFrame) -> DataFrame:
    """Ledger URLs with no archived response record."""
    responses = records.where(F.col("record_type") == "response").select(F.col("target_uri").alias("url"))
    return completed.join(responses, "url", "left_anti")


# Jobs over a folder of tables: each takes (spark, base folder).


def _completed(spark: SparkSession, base: str) -> DataFrame:
    return clean_ledger(read_table(spark, base, LEDGER, ["line"]))


def _notice_urls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, REQUESTS, ["notice_url"])


def run_notice_url_validity(spark: SparkSession, base: str) -> DataFrame:
    return notice_url_validity(_notice_urls(spark, base))


def run_clean_ledger(spark: SparkSession, base: str) -> DataFrame:
    return _completed(spark, base)


def run_pending_urls(spark: SparkSession, base: str) -> DataFrame:
    return pending_urls(_notice_urls(spark, base), _completed(spark, base))


def run_frontier_stats(spark: SparkSession, base: str) -> DataFrame:
    return frontier_stats(_notice_urls(spark, base), _completed(spark, base))


def run_remaining_estimate(spark: SparkSession, base: str) -> DataFrame:
    return remaining_estimate(_notice_urls(spark, base), _completed(spark, base))


def run_unactioned_url_frontier(spark: SparkSession, base: str) -> DataFrame:
    return frontier(read_table(spark, base, UNACTIONED, ["url"]), _completed(spark, base))


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(
        spark, base, WARC_RECORDS, ["warc_file", "record_index", "record_type", "warc_date", "target_uri", "http_status"]
    )


def run_ledger_without_archive(spark: SparkSession, base: str) -> DataFrame:
    return ledger_without_archive(_completed(spark, base), _records(spark, base))


def run_notice_capture_coverage(spark: SparkSession, base: str) -> DataFrame:
    return notice_capture_coverage(_notice_urls(spark, base), _records(spark, base))


def run_notice_capture_lag(spark: SparkSession, base: str) -> DataFrame:
    requests = read_table(spark, base, REQUESTS, ["request_id", "notice_url", "request_date"])
    return notice_capture_lag(requests, _records(spark, base))


def run_capture_status_by_category(spark: SparkSession, base: str) -> DataFrame:
    return capture_status_by_category(
        read_table(spark, base, REQUESTS, ["request_id", "notice_url"]),
        read_table(spark, base, DOMAINS, ["request_id", "domain"]),
        _records(spark, base),
    )


def run_latest_capture_per_url(spark: SparkSession, base: str) -> DataFrame:
    return latest_capture_per_url(_records(spark, base))


# Expected-result SQL (DuckDB) for the jobs above.  Python's str.strip() set of
# whitespace characters, spelled out for DuckDB's trim.
_WS_SQL = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)"
    " || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)"
    " || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)"
    " || chr(8239) || chr(8287) || chr(12288)"
)

CLEAN_LEDGER_SQL = f"""
SELECT DISTINCT trim(line, {_WS_SQL}) AS url FROM crawl_ledger WHERE trim(line, {_WS_SQL}) <> ''"""

_VALID_SQL = "(notice_url LIKE 'http://%' OR notice_url LIKE 'https://%')"

NOTICE_URL_VALIDITY_SQL = f"""
WITH k AS (SELECT CASE WHEN notice_url IS NULL THEN 'null' WHEN notice_url = '' THEN 'empty'
                       WHEN {_VALID_SQL} THEN 'valid' ELSE 'bad_scheme' END AS kind, notice_url
           FROM takedown_requests),
     kinds AS (SELECT unnest(['null', 'empty', 'valid', 'bad_scheme']) AS kind)
SELECT kinds.kind, count(k.kind) AS row_count, count(DISTINCT k.notice_url) AS distinct_urls
FROM kinds LEFT JOIN k ON k.kind = kinds.kind GROUP BY ALL"""

PENDING_URLS_SQL = f"""
SELECT notice_url AS url FROM takedown_requests
WHERE {_VALID_SQL} AND notice_url NOT IN (SELECT url FROM ({CLEAN_LEDGER_SQL}))"""

FRONTIER_STATS_SQL = f"""
WITH l AS ({CLEAN_LEDGER_SQL}),
     r AS (SELECT notice_url, coalesce({_VALID_SQL}, false) AS valid,
                  notice_url IN (SELECT url FROM l) AS done FROM takedown_requests)
SELECT count(*) AS urls_read, count(*) FILTER (WHERE NOT valid) AS invalid,
       count(*) FILTER (WHERE valid AND done) AS completed,
       count(*) FILTER (WHERE valid AND NOT done) AS queued,
       count(DISTINCT notice_url) FILTER (WHERE valid AND NOT done) AS distinct_queued FROM r"""

REMAINING_ESTIMATE_SQL = f"""
SELECT input_rows, ledger_size, greatest(input_rows - ledger_size, 0) AS remaining
FROM (SELECT (SELECT count(*) FROM takedown_requests) AS input_rows,
             (SELECT count(*) FROM ({CLEAN_LEDGER_SQL})) AS ledger_size)"""

UNACTIONED_URL_FRONTIER_SQL = f"""
SELECT DISTINCT url FROM unactioned_urls
WHERE (url LIKE 'http://%' OR url LIKE 'https://%') AND url NOT IN (SELECT url FROM ({CLEAN_LEDGER_SQL}))"""

LEDGER_WITHOUT_ARCHIVE_SQL = f"""
SELECT url FROM ({CLEAN_LEDGER_SQL}) WHERE url NOT IN
  (SELECT target_uri FROM warc_records WHERE record_type = 'response' AND target_uri IS NOT NULL)"""

LATEST_CAPTURE_PER_URL_SQL = """
SELECT target_uri AS url, warc_file, record_index, warc_date, http_status AS status,
       count(*) OVER (PARTITION BY target_uri) AS captures
FROM warc_records WHERE record_type = 'response' AND target_uri IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target_uri
                           ORDER BY warc_date DESC, warc_file DESC, record_index DESC) = 1"""

NOTICE_CAPTURE_COVERAGE_SQL = f"""
WITH u AS (SELECT DISTINCT notice_url AS url FROM takedown_requests WHERE {_VALID_SQL}),
     c AS ({LATEST_CAPTURE_PER_URL_SQL})
SELECT u.url, coalesce(c.captures, 0) AS captures, c.status AS latest_status
FROM u LEFT JOIN c ON u.url = c.url"""

# Percentiles by the definition ``percentile_approx`` is exact for: the
# smallest lag whose rank reaches ``p`` of the month's captured notices.
_LAG_PERCENTILE_SQL = "min(lag) FILTER (WHERE rn >= ceil({p} * k))"

NOTICE_CAPTURE_LAG_SQL = f"""
WITH n AS (SELECT DISTINCT request_id, notice_url AS url,
                  try_strptime(request_date, '%Y-%m-%dT%H:%M:%SZ') AS ts
           FROM takedown_requests
           WHERE strftime(try_strptime(request_date, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = request_date
             AND NOT starts_with(request_date, '0000')),
     c AS (SELECT target_uri AS url, min(warc_date) AS first_capture FROM warc_records
           WHERE record_type = 'response' AND target_uri IS NOT NULL GROUP BY ALL),
     j AS (SELECT date_trunc('month', n.ts) AS month,
                  epoch(c.first_capture - n.ts) / 86400.0 AS lag
           FROM n LEFT JOIN c ON n.url = c.url),
     r AS (SELECT month, lag,
                  row_number() OVER (PARTITION BY month, lag IS NULL ORDER BY lag) AS rn,
                  count(lag) OVER (PARTITION BY month) AS k FROM j)
SELECT month, count(*) AS notices, count(lag) AS captured, count(*) FILTER (WHERE lag < 0) AS captured_before_notice,
       {_LAG_PERCENTILE_SQL.format(p=0.5)} AS p50_lag_days,
       {_LAG_PERCENTILE_SQL.format(p=0.9)} AS p90_lag_days,
       {_LAG_PERCENTILE_SQL.format(p=0.99)} AS p99_lag_days
FROM r GROUP BY ALL ORDER BY month"""

CAPTURE_STATUS_BY_CATEGORY_SQL = f"""
WITH cats AS (SELECT DISTINCT request_id, {DOMAIN_CATEGORY_SQL} AS category FROM takedown_domains
              WHERE request_id IS NOT NULL),
     latest AS ({LATEST_CAPTURE_PER_URL_SQL}),
     per_request AS (SELECT DISTINCT r.request_id, l.status FROM takedown_requests r
                     LEFT JOIN latest l ON r.notice_url = l.url),
     cells AS (SELECT category, status, count(DISTINCT c.request_id) AS request_count
               FROM cats c JOIN per_request p ON c.request_id = p.request_id GROUP BY ALL)
SELECT category, status, request_count,
       request_count / sum(request_count) OVER (PARTITION BY category) AS share
FROM cells ORDER BY category, status NULLS FIRST"""


# ------------------------------------------------------------ redirects

MAX_REDIRECTS = 10


def notice_redirects(urls: DataFrame, redirects: DataFrame, url_col: str = "notice_url", limit: int = MAX_REDIRECTS) -> DataFrame:
    """Where each distinct fetchable URL ends up, following at most ``limit`` redirects.

    A chain that would go on, such as a circle, is ``too_many_redirects`` and has no final URL.
    """
    moved = redirects.where(F.col("status").isin(301, 302, 303, 307, 308) & (F.col("location") != ""))
    moved = moved.select(F.col("url").alias("_from"), F.col("location").alias("_to"))
    found = fetchable_urls(urls, url_col).distinct().select("url", F.col("url").alias("final_url"), F.lit(0).alias("redirects"))
    for _ in range(limit):
        found = found.join(moved, F.col("final_url") == F.col("_from"), "left").select(
            "url", F.coalesce("_to", "final_url").alias("final_url"), (F.col("redirects") + F.col("_to").isNotNull().cast("int")).alias("redirects"))
    more = F.col("_to").isNotNull()
    return found.join(moved, F.col("final_url") == F.col("_from"), "left").select(
        "url", F.when(more, "too_many_redirects").otherwise("reached").alias("outcome"), "redirects", F.when(~more, F.col("final_url")).alias("final_url"))


def redirect_targets(found: DataFrame) -> DataFrame:
    """How many notice URLs end at each final URL."""
    return found.where(F.col("final_url").isNotNull()).groupBy("final_url").agg(F.count("*").alias("notice_urls"))


def run_notice_redirects(spark: SparkSession, base: str) -> DataFrame:
    return notice_redirects(read_table(spark, base, "takedown_requests", ["notice_url"]), read_table(spark, base, "fetch_redirects"))


def run_redirect_targets(spark: SparkSession, base: str) -> DataFrame:
    """The pages on which notice URLs end, with how many do."""
    return redirect_targets(run_notice_redirects(spark, base))


NOTICE_REDIRECTS_SQL = """
WITH RECURSIVE moved AS (
  SELECT url, location FROM fetch_redirects WHERE status IN (301, 302, 303, 307, 308) AND location <> ''
), chain AS (
  SELECT DISTINCT notice_url AS url, notice_url AS place, 0 AS n FROM takedown_requests
  WHERE notice_url LIKE 'http://%' OR notice_url LIKE 'https://%'
  UNION ALL
  SELECT c.url, m.location, c.n + 1 FROM chain c JOIN moved m ON m.url = c.place WHERE c.n < 11
), longest AS (SELECT url, max(n) AS n, arg_max(place, n) AS place FROM chain GROUP BY url)
SELECT url, CASE WHEN n > 10 THEN 'too_many_redirects' ELSE 'reached' END AS outcome,
       CAST(least(n, 10) AS INTEGER) AS redirects, CASE WHEN n <= 10 THEN place END AS final_url
FROM longest"""

REDIRECT_TARGETS_SQL = f"""
SELECT final_url, count(*) AS notice_urls FROM ({NOTICE_REDIRECTS_SQL}) WHERE final_url IS NOT NULL GROUP BY 1"""
