"""Who targets what, and when: campaigns of notices, and counts with every subtotal.

Both reports start from pairs of a domain row and its request row.  A domain that draws a tenth of all rows, named mostly
by one reporting organisation, is spread over tasks by request id until only small counts are left.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.functions.dates import epoch_seconds, parse_strict_ts, request_month
from noticeflow.operators.joins import join_in_small_tasks, small_tasks
from noticeflow.plans.targeting import DOMAIN_CATEGORY_SQL, domain_categories
from noticeflow.plans.volume import REQUEST_MONTH_SQL
from noticeflow.sources.tables import DOMAINS, REQUESTS, read_table

CUBE_COLUMNS = ("year", "category", "reporter_name")


def takedown_campaigns(requests: DataFrame, domains: DataFrame, gap_days: float = 30) -> DataFrame:
    """Unbroken series of notices by one reporting organisation against one domain.

    A notice at most ``gap_days`` times 24 hours after the one before belongs to the same campaign.  Notices without a valid
    date or a reporter, and null or empty domains, belong to none.  Returns ``reporter_name, domain, first_request, last_request,
    request_count``; repeated rows change nothing.

    Time is cut into slots as long as the gap.  Notices in one slot always belong together, so only slots have to be put in
    order, and a pair of names has no more of them than its years hold, however many notices it has.  Requests are counted per slot
    where the join left them, so that only these counts are shuffled after it.
    """
    gap = max(1, int(gap_days * 86400))
    slot_of = lambda time: F.floor(epoch_seconds(time) / gap)
    pair = ["reporter_name", "domain"]
    sent = requests.select("request_id", "reporter_name", parse_strict_ts("request_date").alias("time")).where("reporter_name is not null and time is not null")
    notices = join_in_small_tasks(domains.select("request_id", "domain"), sent).where("domain <> ''").withColumn("slot", slot_of("time"))
    # A request may lie in several slots, if exported with several dates, or come again in one.  ``earlier`` is the slot of its notice before.
    of_request = Window.partitionBy("request_id", *pair).orderBy("slot")
    slots = (
        notices.withColumn("earlier", F.lag("slot").over(of_request))
        .groupBy(*pair, "slot", "earlier")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("notices"))
    )
    in_order = Window.partitionBy(*pair).orderBy("slot")
    opens = F.min("first").over(in_order.rangeBetween(Window.currentRow, Window.currentRow))
    pause = epoch_seconds(opens) - epoch_seconds(F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1)))
    campaigns = slots.withColumn("begins", F.when(F.coalesce(pause > gap, F.lit(True)), opens)).withColumn(
        "first_request", F.last("begins", ignorenulls=True).over(in_order))
    # Only the first notice of a request in a campaign counts.
    counts = F.coalesce(F.col("earlier") < slot_of("first_request"), F.lit(True))
    return campaigns.groupBy(*pair, "first_request").agg(
        F.max("last").alias("last_request"), F.sum(F.when(counts, F.col("notices")).otherwise(0)).alias("request_count"))


def _levels(columns: tuple[str, ...], schema) -> Column:
    """For each subset of ``columns``: its names, and a row's values with null in place of all other columns."""
    subsets = [kept for n in range(len(columns) + 1) for kept in combinations(columns, n)]
    return F.array(*[
        F.struct(F.lit(",".join(kept)).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast(schema[c].dataType)).alias(c) for c in columns])
        for kept in subsets
    ])


def _distinct_per_level(pairs: DataFrame, counted: str, out: str, tasks: int = 0) -> DataFrame:
    """Distinct non-null values of ``counted`` for every combination of values at every level.

    With ``tasks``, each value is brought to one of so many tasks, repeated rows left out, before it is set in every level.
    """
    rows = pairs.select(counted, *CUBE_COLUMNS).distinct()
    if tasks:
        rows = rows.where(F.col(counted).isNotNull()).repartition(tasks, counted)
    rows = rows.select(counted, F.inline(_levels(CUBE_COLUMNS, rows.schema))).distinct()
    return rows.groupBy("level", *CUBE_COLUMNS).agg(F.count(counted).alias(out))


def takedown_cube(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Distinct requests and domains by year, platform category and reporting organisation, with every subtotal.

    ``level`` names the columns that a row is counted by, joined by commas; it is empty for the grand total.  All other columns are
    null.  A null year or reporter is a group like any other.  A request that touches several categories counts once in each
    and once in every total above them.

    Distinct values are found level by level before anything is counted.  For requests that happens where the join left them, and for domains
    in tasks of a bounded number of rows, so that only counts are shuffled after that.
    """
    dated = requests.select("request_id", "reporter_name", F.year(request_month("request_date")).alias("year"))
    pairs = join_in_small_tasks(domain_categories(domains), dated)
    counts = _distinct_per_level(pairs, "request_id", "request_count").withColumn("domain_count", F.lit(0).cast("bigint"))
    named = _distinct_per_level(pairs, "domain", "domain_count", small_tasks(domains)).withColumn("request_count", F.lit(0).cast("bigint"))
    return counts.unionByName(named).groupBy("level", *CUBE_COLUMNS).agg(
        F.sum("request_count").alias("request_count"), F.sum("domain_count").alias("domain_count"))


# Jobs over a folder of tables: each takes (spark, base folder).


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, REQUESTS, ["request_id", "request_date", "reporter_name"]), read_table(spark, base, DOMAINS, ["request_id", "domain"])


def run_takedown_campaigns(spark: SparkSession, base: str) -> DataFrame:
    return takedown_campaigns(*_tables(spark, base))


def run_takedown_cube(spark: SparkSession, base: str) -> DataFrame:
    return takedown_cube(*_tables(spark, base))


# Expected-result SQL (DuckDB).
TAKEDOWN_CAMPAIGNS_SQL = f"""
WITH r AS (SELECT request_id, reporter_name, try_strptime(request_date, '%Y-%m-%dT%H:%M:%SZ') AS time
           FROM takedown_requests WHERE reporter_name IS NOT NULL AND {REQUEST_MONTH_SQL} IS NOT NULL),
     p AS (SELECT DISTINCT reporter_name, domain, time, request_id FROM takedown_domains JOIN r USING (request_id) WHERE domain <> ''),
     s AS (SELECT *, coalesce(epoch(time) - epoch(lag(time) OVER w) > 30 * 86400, true) AS begins FROM p
           WINDOW w AS (PARTITION BY reporter_name, domain ORDER BY time, request_id)),
     c AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY reporter_name, domain ORDER BY time, request_id ROWS UNBOUNDED PRECEDING) AS campaign FROM s)
SELECT reporter_name, domain, min(time), max(time), count(DISTINCT request_id) FROM c GROUP BY reporter_name, domain, campaign"""

TAKEDOWN_CUBE_SQL = f"""
WITH r AS (SELECT request_id, reporter_name, CAST(year({REQUEST_MONTH_SQL}) AS INTEGER) AS year FROM takedown_requests),
     d AS (SELECT request_id, domain, {DOMAIN_CATEGORY_SQL} AS category FROM takedown_domains)
SELECT concat_ws(',', CASE grouping(year) WHEN 0 THEN 'year' END, CASE grouping(category) WHEN 0 THEN 'category' END,
                 CASE grouping(reporter_name) WHEN 0 THEN 'reporter_name' END) AS level,
       year, category, reporter_name, count(DISTINCT request_id), count(DISTINCT domain)
FROM d JOIN r USING (request_id) GROUP BY CUBE (year, category, reporter_name)"""
