"""Which kinds of platform takedown notices target, month by month.

Every report here starts from the same pairs: each domain row joined to its
request row on ``request_id`` (null ids and orphans drop, ``m * n`` pairs for
an id with ``m`` domain rows and ``n`` request rows), with the domain's
platform category and the request's calendar month.

Plan shape.  The join shuffles both sides by ``request_id``; every later
dedupe is keyed by ``request_id`` plus other columns, which the join's hash
partitioning already satisfies, so distinct-request counting costs no extra
shuffle.  What reaches the final exchange is pre-aggregated per
(month, category) and is tiny.  No Python runs unless a caller passes a Python
classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.functions.categories import categorize
from noticeflow.functions.classifiers import (
    ColumnClassifier,
    PythonDomainClassifier,
    as_column_classifier,
    suffix_label,
)
from noticeflow.functions.dates import request_month
from noticeflow.plans.volume import REQUEST_MONTH_SQL
from noticeflow.operators.aggregates import (
    count_distinct_with_null,
    share_of_group,
    top_n,
)
from noticeflow.operators.joins import align_key, join_domains_requests, join_in_small_tasks
from noticeflow.operators.reshape import fold_tail, zero_fill
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import DOMAINS, REQUESTS, UNACTIONED, read_table

OTHER_AGGREGATED = "Other Aggregated"

# Expected-result SQL (DuckDB) for the platform category of ``domain``, written out
# by hand for the SQL checks below.
DOMAIN_CATEGORY_SQL = """CASE
  WHEN domain IS NULL THEN 'Unknown'
  WHEN lower(domain) LIKE '%torrent%'
    OR lower(domain) IN ('thepiratebay.org', '1337x.to', 'yts.mx', 'rarbg.to', 'rutracker.org')
    THEN 'P2P/Torrent'
  WHEN contains(lower(domain), 'mega.nz') OR contains(lower(domain), 'rapidgator')
    OR contains(lower(domain), '1fichier') OR contains(lower(domain), 'zippyshare')
    OR contains(lower(domain), 'uploaded.net') THEN 'Cyberlocker/Hosting'
  WHEN contains(lower(domain), 'youtube.com') OR contains(lower(domain), 'dailymotion.com')
    OR contains(lower(domain), 'vimeo.com') OR contains(lower(domain), 'soundcloud.com')
    THEN 'UGC Platform'
  WHEN contains(lower(domain), 'facebook.com') OR contains(lower(domain), 'twitter.com')
    OR contains(lower(domain), 'vk.com') OR contains(lower(domain), 'instagram.com')
    THEN 'Social Media'
  WHEN contains(lower(domain), 'drive.google.com') OR contains(lower(domain), 'docs.google.com')
    THEN 'Cloud Storage Abuse'
  WHEN contains(lower(domain), 'google.com') OR contains(lower(domain), 'blogspot.com')
    THEN 'Google Service (Other)'
  WHEN contains(lower(domain), 'dropbox.com') THEN 'Cloud Storage Abuse'
  WHEN contains(lower(domain), 'stream') OR contains(lower(domain), 'movie')
    OR contains(lower(domain), 'watch') THEN 'Streaming (Generic)'
  ELSE 'Other/Unknown' END"""

# Expected-result SQL (DuckDB): distinct requests per month and category, and the
# share of the month's summed counts.
PLATFORM_SHARE_SQL = f"""
WITH r AS (SELECT request_id, {REQUEST_MONTH_SQL} AS month FROM takedown_requests),
     d AS (SELECT request_id, {DOMAIN_CATEGORY_SQL} AS category FROM takedown_domains),
     cells AS (SELECT r.month, d.category, count(DISTINCT r.request_id) AS request_count
               FROM d JOIN r ON d.request_id = r.request_id GROUP BY ALL)
SELECT month, category, request_count,
       request_count / sum(request_count) OVER (PARTITION BY month) AS proportion
FROM cells ORDER BY month NULLS FIRST, category"""


def request_months(requests: DataFrame) -> DataFrame:
    """``(request_id, month)`` per request row, reading only two columns."""
    return requests.select("request_id", request_month("request_date").alias("month"))


def domain_categories(domains: DataFrame, classifier: ColumnClassifier | None = None) -> DataFrame:
    """``(request_id, domain, category)`` per domain row."""
    classify = as_column_classifier(classifier)
    return domains.select("request_id", "domain", classify(F.col("domain")).alias("category"))


def categorized_pairs(
    requests: DataFrame, domains: DataFrame, classifier: ColumnClassifier | None = None
) -> DataFrame:
    """Joined (domain row, request row) pairs with month and category."""
    return join_domains_requests(domain_categories(domains, classifier), request_months(requests))


def month_category_requests(
    requests: DataFrame, domains: DataFrame, classifier: ColumnClassifier | None = None
) -> DataFrame:
    """Distinct ``(request_id, month, category)`` triples of the pairs."""
    pairs = categorized_pairs(requests, domains, classifier)
    return pairs.select("request_id", "month", "category").distinct()


def platform_share(
    requests: DataFrame, domains: DataFrame, classifier: ColumnClassifier | None = None
) -> DataFrame:
    """Each category's share of each month's distinct requests.

    ``request_count`` counts a request once in every category it touches;
    ``proportion`` divides by the month's summed counts, so a month's
    proportions add up to 1.  Null month is a month of its own.
    """
    cells = (
        month_category_requests(requests, domains, classifier)
        .groupBy("month", "category")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    return cells.withColumn("proportion", share_of_group("request_count", ["month"])).orderBy(
        F.asc_nulls_first("month"), F.asc("category")
    )


def categorize_domains(domains: DataFrame) -> DataFrame:
    """Every distinct domain value (null included) with its category."""
    return domains.select("domain").distinct().select("domain", categorize("domain").alias("category"))


def category_weights(share: DataFrame) -> DataFrame:
    """Sum of each category's monthly proportions, and how many months it has."""
    return share.groupBy("category").agg(
        F.sum("proportion").alias("weight"), F.count(F.lit(1)).alias("months")
    )


def category_rank(share: DataFrame, max_categories: int = 10) -> DataFrame:
    """Categories ranked by weight (ties by name), marking those kept unfolded.

    The input has one row per category, a set bounded by the classifier's
    labels, so the un-partitioned ranking window runs on a handful of rows.
    """
    weights = category_weights(share)
    w = Window.orderBy(F.desc("weight"), F.asc("category"))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = weights.withColumn("rank", F.row_number().over(w))
    return ranked.select(
        "category",
        "weight",
        "rank",
        ((n <= max_categories) | (F.col("rank") <= max_categories - 1)).alias("kept"),
    )


def platform_trend_matrix(share: DataFrame, max_categories: int = 10) -> DataFrame:
    """Zero-filled month x category matrix of shares, tail folded, in long form.

    If more than ``max_categories`` categories occur, all but the
    ``max_categories - 1`` heaviest are summed into ``Other Aggregated``.
    """
    folded = fold_tail(
        share.select("month", "category", "proportion"),
        "category",
        "proportion",
        ["month"],
        max_categories,
        OTHER_AGGREGATED,
    )
    return zero_fill(folded, "month", "category", "proportion").orderBy(
        F.asc_nulls_first("month"), F.asc("category")
    )


def category_totals(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Distinct requests and pairs per category over the whole period.

    The first aggregation, per (request_id, category), runs on the join's
    partitioning; only per-category partial counts are shuffled after it.
    """
    pairs = join_domains_requests(domain_categories(domains), requests.select("request_id"))
    per_request = pairs.groupBy("request_id", "category").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_request.groupBy("category")
        .agg(F.count(F.lit(1)).alias("request_count"), F.sum("rows").alias("domain_rows"))
        .orderBy(F.desc("request_count"), F.asc("category"))
    )


def notice_size_distribution(
    requests: DataFrame, domains: DataFrame, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per month and platform category: how many URLs a notice names.

    A notice's size is the sum of its four URL counters (removed, not
    indexed, no action, pending).  A request row with a null or negative
    counter has no size and is only counted in ``invalid_notices``.  Each
    distinct (request, month, size) falls in every category its domain rows
    touch.  Per cell: notices, invalid notices, mean, ``percentiles``
    (``percentile_approx``, memory bounded by ``accuracy`` however many
    notices a cell holds) and the largest size.
    """
    counters = [F.col(c) for c in ("urls_removed", "urls_not_indexed", "urls_no_action", "urls_pending")]
    valid = None
    for c in counters:
        ok = c.isNotNull() & (c >= 0)
        valid = ok if valid is None else valid & ok
    size = F.when(valid, counters[0] + counters[1] + counters[2] + counters[3])
    sized = requests.select("request_id", request_month("request_date").alias("month"), size.alias("size")).distinct()
    cats = domain_categories(domains).select("request_id", "category").distinct()
    cells = join_domains_requests(cats, sized)
    names = [f"p{round(p * 100):02d}_urls" for p in percentiles]
    q = F.percentile_approx("size", list(percentiles), accuracy)
    out = cells.groupBy("month", "category").agg(
        F.count("size").alias("notices"),
        F.count_if(F.col("size").isNull()).alias("invalid_notices"),
        F.avg("size").alias("mean_urls"),
        q.alias("q"),
        F.max("size").alias("max_urls"),
    )
    return out.select(
        "month", "category", "notices", "invalid_notices", "mean_urls",
        *[F.col("q")[i].alias(n) for i, n in enumerate(names)], "max_urls",
    ).orderBy(F.asc_nulls_first("month"), "category")


def top_targeted_domains(domains: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` domains (as stored) named in the most distinct requests."""
    counts = domains.groupBy("domain").agg(count_distinct_with_null("request_id").alias("request_count"))
    return top_n(counts, "request_count", ["domain"], n)


def category_mix(requests: DataFrame, domains: DataFrame, by: str) -> DataFrame:
    """How the distinct requests of each value of ``by`` spread over categories.

    A request counts once in every category it touches.  The (request, ``by``,
    category) triples are deduplicated before the count, so a hot sender only
    weighs on the partial aggregation, never on one task's distinct set.
    """
    pairs = join_in_small_tasks(domain_categories(domains), requests.select("request_id", by))
    cells = (
        pairs.select("request_id", by, "category")
        .distinct()
        .groupBy(by, "category")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    return cells.withColumn("share", share_of_group("request_count", [by]))


def owner_category_mix(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """How each owner's distinct requests spread over categories."""
    return category_mix(requests, domains, "owner_name")


def reporter_category_mix(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """How each reporting organisation's distinct requests spread over categories."""
    return category_mix(requests, domains, "reporter_name")


def unactioned_urls_by_category(unactioned: DataFrame) -> DataFrame:
    """Rows, distinct URLs and distinct requests per category of left-in URLs."""
    return (
        unactioned.select("request_id", "url", categorize("domain").alias("category"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("url_rows"),
            F.count_distinct("url").alias("distinct_urls"),
            F.count_distinct("request_id").alias("distinct_requests"),
        )
    )


def domain_first_seen(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """First and last month of each domain (as stored) and its distinct requests.

    Pairs with a null month are left out.  The per-(domain, request) step runs
    on the join's partitioning, so a hot domain is pre-aggregated before its
    single shuffle.
    """
    pairs = join_in_small_tasks(domains.select("request_id", "domain"), request_months(requests))
    per_request = (
        pairs.where(F.col("month").isNotNull())
        .groupBy("domain", "request_id")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    )
    return per_request.groupBy("domain").agg(
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.count(F.lit(1)).alias("request_count"),
    )


def monthly_new_domains(first_seen: DataFrame) -> DataFrame:
    """Domains first seen per month and the running total."""
    per_month = first_seen.groupBy(F.col("first_month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_domains")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("cumulative_domains", F.sum("new_domains").over(running)).orderBy("month")


def monthly_top_category(share: DataFrame) -> DataFrame:
    """The category with the highest share of every month (ties by name)."""
    by_month = Window.partitionBy("month")
    ranked = share.withColumn(
        "pos", F.row_number().over(by_month.orderBy(F.desc("proportion"), F.asc("category")))
    ).withColumn("categories", F.count(F.lit(1)).over(by_month))
    return (
        ranked.where(F.col("pos") == 1)
        .select("month", "category", "proportion", "categories")
        .orderBy(F.asc_nulls_first("month"))
    )


def category_share_change(matrix: DataFrame) -> DataFrame:
    """Month-over-month change of each category's share in the matrix."""
    w = Window.partitionBy("category").orderBy("month")
    prev = F.lag("proportion").over(w)
    return (
        matrix.where(F.col("month").isNotNull())
        .select(
            "month",
            "category",
            "proportion",
            prev.alias("previous_proportion"),
        )
        .withColumn("change", F.col("proportion") - F.col("previous_proportion"))
        .orderBy("month", "category")
    )


def request_domain_fanout(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """How many requests name k domain rows, for every k that occurs (0 too).

    Both sides are reduced per ``request_id`` before the join, which then
    meets them on the same hash partitioning.
    """
    ids = requests.select("request_id").distinct()
    counts = (
        align_key(domains.select("request_id"), ids, "request_id")
        .where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    k = F.coalesce(F.col("k"), F.lit(0)).cast("bigint")
    return (
        ids.join(counts, "request_id", "left")
        .groupBy(k.alias("domains_per_request"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy("domains_per_request")
    )


# Jobs over a folder of tables: each takes (spark, base folder).


def run_platform_share(spark: SparkSession, base: str) -> DataFrame:
    return platform_share(
        read_table(spark, base, REQUESTS, ["request_id", "request_date"]),
        read_table(spark, base, DOMAINS, ["request_id", "domain"]),
    )


def _share(spark: SparkSession, base: str) -> DataFrame:
    return run_platform_share(spark, base)


def _pair_inputs(spark: SparkSession, base: str, *request_cols: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, base, REQUESTS, ["request_id", *request_cols]),
        read_table(spark, base, DOMAINS, ["request_id", "domain"]),
    )


def run_categorize_domains(spark: SparkSession, base: str) -> DataFrame:
    return categorize_domains(read_table(spark, base, DOMAINS, ["domain"]))


def run_platform_trend_matrix(spark: SparkSession, base: str) -> DataFrame:
    return platform_trend_matrix(_share(spark, base))


def run_category_weights(spark: SparkSession, base: str) -> DataFrame:
    return category_weights(_share(spark, base))


def run_category_rank(spark: SparkSession, base: str) -> DataFrame:
    return category_rank(_share(spark, base))


def run_category_totals(spark: SparkSession, base: str) -> DataFrame:
    return category_totals(*_pair_inputs(spark, base))


def run_top_targeted_domains(spark: SparkSession, base: str) -> DataFrame:
    return top_targeted_domains(read_table(spark, base, DOMAINS, ["request_id", "domain"]))


def run_owner_category_mix(spark: SparkSession, base: str) -> DataFrame:
    return owner_category_mix(*_pair_inputs(spark, base, "owner_name"))


def run_reporter_category_mix(spark: SparkSession, base: str) -> DataFrame:
    return reporter_category_mix(*_pair_inputs(spark, base, "reporter_name"))


def run_notice_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    return notice_size_distribution(
        *_pair_inputs(spark, base, "request_date", "urls_removed", "urls_not_indexed", "urls_no_action", "urls_pending")
    )


def run_unactioned_urls_by_category(spark: SparkSession, base: str) -> DataFrame:
    return unactioned_urls_by_category(read_table(spark, base, UNACTIONED, ["request_id", "domain", "url"]))


def run_custom_classifier_share(spark: SparkSession, base: str) -> DataFrame:
    """Platform share with hosts labelled by their last name part (a Python classifier)."""
    ship_package(spark)  # the classifier's code runs on the executors
    requests, domains = _pair_inputs(spark, base, "request_date")
    return platform_share(requests, domains, PythonDomainClassifier(suffix_label))


def run_domain_first_seen(spark: SparkSession, base: str) -> DataFrame:
    return domain_first_seen(*_pair_inputs(spark, base, "request_date"))


def run_monthly_new_domains(spark: SparkSession, base: str) -> DataFrame:
    return monthly_new_domains(run_domain_first_seen(spark, base))


def run_monthly_top_category(spark: SparkSession, base: str) -> DataFrame:
    return monthly_top_category(_share(spark, base))


def run_category_share_change(spark: SparkSession, base: str) -> DataFrame:
    return category_share_change(run_platform_trend_matrix(spark, base))


def run_request_domain_fanout(spark: SparkSession, base: str) -> DataFrame:
    return request_domain_fanout(
        read_table(spark, base, REQUESTS, ["request_id"]),
        read_table(spark, base, DOMAINS, ["request_id"]),
    )


# Expected-result SQL (DuckDB) for the reports above.
_PAIRS_SQL = f"""pairs AS (
  SELECT d.request_id, d.domain, {DOMAIN_CATEGORY_SQL.replace("domain", "d.domain")} AS category,
         r.month, r.owner_name, r.reporter_name
  FROM takedown_domains d
  JOIN (SELECT request_id, owner_name, reporter_name, {REQUEST_MONTH_SQL} AS month FROM takedown_requests) r
    ON d.request_id = r.request_id)"""

CATEGORIZE_DOMAINS_SQL = f"""
SELECT domain, {DOMAIN_CATEGORY_SQL} AS category FROM (SELECT DISTINCT domain FROM takedown_domains)"""

CATEGORY_WEIGHTS_SQL = f"""
WITH s AS ({PLATFORM_SHARE_SQL})
SELECT category, sum(proportion) AS weight, count(*) AS months FROM s GROUP BY ALL"""

CATEGORY_RANK_SQL = f"""
WITH w AS ({CATEGORY_WEIGHTS_SQL}),
     r AS (SELECT category, weight,
                  CAST(row_number() OVER (ORDER BY weight DESC, category) AS INTEGER) AS rank,
                  count(*) OVER () AS n FROM w)
SELECT category, weight, rank, (n <= 10 OR rank <= 9) AS kept FROM r"""

PLATFORM_TREND_MATRIX_SQL = f"""
WITH s AS ({PLATFORM_SHARE_SQL}),
     rk AS ({CATEGORY_RANK_SQL}),
     f AS (SELECT s.month, CASE WHEN rk.kept THEN s.category ELSE 'Other Aggregated' END AS category,
                  sum(s.proportion) AS proportion
           FROM s JOIN rk ON s.category = rk.category GROUP BY ALL),
     months AS (SELECT DISTINCT month FROM f),
     cats AS (SELECT DISTINCT category FROM f)
SELECT m.month, c.category, coalesce(f.proportion, 0.0) AS proportion
FROM months m CROSS JOIN cats c
LEFT JOIN f ON f.month IS NOT DISTINCT FROM m.month AND f.category = c.category
ORDER BY m.month NULLS FIRST, c.category"""

CATEGORY_TOTALS_SQL = f"""
WITH {_PAIRS_SQL}
SELECT category, count(DISTINCT request_id) AS request_count, count(*) AS domain_rows
FROM pairs GROUP BY ALL ORDER BY request_count DESC, category"""

TOP_TARGETED_DOMAINS_SQL = """
SELECT domain, count(DISTINCT row(request_id)) AS request_count FROM takedown_domains GROUP BY ALL
ORDER BY request_count DESC, domain NULLS FIRST LIMIT 25"""

OWNER_CATEGORY_MIX_SQL = f"""
WITH {_PAIRS_SQL},
     c AS (SELECT owner_name, category, count(DISTINCT request_id) AS request_count FROM pairs GROUP BY ALL)
SELECT owner_name, category, request_count,
       request_count / sum(request_count) OVER (PARTITION BY owner_name) AS share FROM c"""

REPORTER_CATEGORY_MIX_SQL = f"""
WITH {_PAIRS_SQL},
     c AS (SELECT reporter_name, category, count(DISTINCT request_id) AS request_count FROM pairs GROUP BY ALL)
SELECT reporter_name, category, request_count,
       request_count / sum(request_count) OVER (PARTITION BY reporter_name) AS share FROM c"""

# Percentiles by the definition ``percentile_approx`` is exact for: the
# smallest size whose rank reaches ``p`` of the cell's sized notices.
_SIZE_PERCENTILE_SQL = "min(size) FILTER (WHERE rn >= ceil({p} * k))"

NOTICE_SIZE_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT DISTINCT request_id, {REQUEST_MONTH_SQL} AS month,
                  CASE WHEN urls_removed >= 0 AND urls_not_indexed >= 0 AND urls_no_action >= 0 AND urls_pending >= 0
                       THEN urls_removed + urls_not_indexed + urls_no_action + urls_pending END AS size
           FROM takedown_requests),
     c AS (SELECT DISTINCT request_id, {DOMAIN_CATEGORY_SQL} AS category FROM takedown_domains),
     j AS (SELECT s.month, c.category, s.size FROM c JOIN s ON c.request_id = s.request_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY month, category, size IS NULL ORDER BY size) AS rn,
                  count(size) OVER (PARTITION BY month, category) AS k FROM j)
SELECT month, category, count(size) AS notices, count(*) FILTER (WHERE size IS NULL) AS invalid_notices,
       avg(size) AS mean_urls,
       {_SIZE_PERCENTILE_SQL.format(p=0.5)} AS p50_urls,
       {_SIZE_PERCENTILE_SQL.format(p=0.9)} AS p90_urls,
       {_SIZE_PERCENTILE_SQL.format(p=0.99)} AS p99_urls,
       max(size) AS max_urls
FROM r GROUP BY ALL ORDER BY month NULLS FIRST, category"""

UNACTIONED_URLS_BY_CATEGORY_SQL = f"""
SELECT {DOMAIN_CATEGORY_SQL} AS category, count(*) AS url_rows, count(DISTINCT url) AS distinct_urls,
       count(DISTINCT request_id) AS distinct_requests
FROM unactioned_urls GROUP BY ALL"""

DOMAIN_FIRST_SEEN_SQL = f"""
WITH {_PAIRS_SQL}
SELECT domain, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT request_id) AS request_count
FROM pairs WHERE month IS NOT NULL GROUP BY ALL"""

MONTHLY_NEW_DOMAINS_SQL = f"""
WITH f AS ({DOMAIN_FIRST_SEEN_SQL}),
     m AS (SELECT first_month AS month, count(*) AS new_domains FROM f GROUP BY ALL)
SELECT month, new_domains,
       CAST(sum(new_domains) OVER (ORDER BY month) AS BIGINT) AS cumulative_domains
FROM m ORDER BY month"""

MONTHLY_TOP_CATEGORY_SQL = f"""
WITH s AS ({PLATFORM_SHARE_SQL}),
     r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY proportion DESC, category) AS pos,
                  count(*) OVER (PARTITION BY month) AS categories FROM s)
SELECT month, category, proportion, categories FROM r WHERE pos = 1 ORDER BY month NULLS FIRST"""

CATEGORY_SHARE_CHANGE_SQL = f"""
WITH m AS ({PLATFORM_TREND_MATRIX_SQL}),
     l AS (SELECT month, category, proportion,
                  lag(proportion) OVER (PARTITION BY category ORDER BY month) AS previous_proportion
           FROM m WHERE month IS NOT NULL)
SELECT *, proportion - previous_proportion AS change FROM l ORDER BY month, category"""

REQUEST_DOMAIN_FANOUT_SQL = """
WITH ids AS (SELECT DISTINCT request_id FROM takedown_requests),
     k AS (SELECT ids.request_id, count(d.request_id) AS k
           FROM ids LEFT JOIN takedown_domains d ON d.request_id = ids.request_id GROUP BY ALL)
SELECT k AS domains_per_request, count(*) AS requests FROM k GROUP BY ALL ORDER BY 1"""
