"""Who and what belongs together: owners under several ids and spellings, and domains that notices name together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.operators.components import connected_components
from noticeflow.session import written
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import DOMAINS, REQUESTS, read_table

# Every character that Unicode counts as white space.
WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def clean_name(name: Column) -> Column:
    """A name without differences of case, spacing and accent composition; null if nothing is left."""
    composed = F.pandas_udf(_composed, "string")(name)
    spaced = F.trim(F.regexp_replace(F.lower(composed), WHITE_SPACE, " "))
    return F.when(spaced != "", spaced)


def owner_entities(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Copyright owners, each with all its ids and spellings, and how many requests name it.

    Rows of ``requests(request_id, owner_id, owner_name)`` belong to the same owner if they share an id or a cleaned name,
    directly or through other rows.  An owner is shown by its smallest id and its most frequent spelling, the first of equals.
    Rows with neither id nor name are left out.

    Names are cleaned once per id and spelling, not once per request, and only these combinations take part in the search for owners.
    """
    ship_package(spark)
    per_request = requests.groupBy("owner_id", "owner_name", "request_id").agg(F.count("*").alias("n"))
    per_request = written(spark, per_request, "owner-requests")
    combinations = per_request.groupBy("owner_id", "owner_name").agg(F.sum("n").alias("n")).withColumn("clean", clean_name(F.col("owner_name")))
    # Ids and names are nodes of one graph, told apart by their first character.
    by_id, by_name = F.concat(F.lit("#"), F.col("owner_id").cast("string")), F.concat(F.lit("="), F.col("clean"))
    combinations = written(spark, combinations.select("*", by_id.alias("a"), by_name.alias("b"), F.coalesce(by_id, by_name).alias("node")).where("node is not null"), "owner-names")
    components = connected_components(spark, combinations.select("a", "b").distinct())
    combinations = combinations.join(components, "node", "left").select(
        F.coalesce("component", "node").alias("owner"), "owner_id", F.when(F.col("clean").isNotNull(), F.col("owner_name")).alias("spelling"), "owner_name", "n")
    combinations = written(spark, combinations, "owners")

    spellings = combinations.where("spelling is not null").groupBy("owner", "spelling").agg(F.sum("n").alias("n")).groupBy("owner").agg(
        F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("owner_name"), F.count("*").alias("spelling_count"))
    ids = combinations.where("owner_id is not null").select("owner", "owner_id").distinct().groupBy("owner").agg(
        F.min("owner_id").alias("owner_id"), F.count("*").alias("id_count"))
    same = per_request["owner_id"].eqNullSafe(combinations["owner_id"]) & per_request["owner_name"].eqNullSafe(combinations["owner_name"])
    counts = per_request.join(combinations, same).select("owner", "request_id").distinct().groupBy("owner").agg(F.count("request_id").alias("request_count"))
    zero = F.lit(0).cast("long")
    return counts.join(ids, "owner", "left").join(spellings, "owner", "left").select(
        "owner_id", "owner_name", F.coalesce("id_count", zero).alias("id_count"), F.coalesce("spelling_count", zero).alias("spelling_count"), "request_count")


def cotargeted_domains(spark: SparkSession, domains: DataFrame, min_requests: int = 3, block_domains: int = 100) -> DataFrame:
    """Pairs of domains that at least ``min_requests`` requests name together, more often than chance would have it.

    ``domains`` has ``request_id`` and ``domain``; repeated rows and those without an id or a domain don't count.  ``lift`` is how many times more often
    than by chance two domains meet; only pairs above 1 are returned.

    Domains that too few requests name can't be in a pair and are dropped first.  A request's domains are then cut into blocks of
    about ``block_domains``, and every two blocks are paired by themselves, so that a request that names very many is spread over tasks.
    """
    named = written(spark, domains.where("request_id is not null and domain <> ''").select("request_id", "domain").distinct(), "named-domains")
    n_requests = named.select("request_id").distinct().count()
    frequent = named.groupBy("domain").agg(F.count("*").alias("requests")).where(F.col("requests") >= min_requests)
    # Numbers take less room in pairs than names; they stay the same once written.
    frequent = written(spark, frequent.withColumn("number", F.monotonically_increasing_id()), "frequent-domains")
    named = written(spark, named.join(frequent, "domain").select("request_id", "number"), "numbered-domains")

    sizes = written(spark, named.groupBy("request_id").agg(F.ceil(F.count("*") / block_domains).alias("blocks")).where("blocks > 1"), "large-requests")
    placed = named.join(sizes, "request_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("number"), F.col("blocks")))
    blocks = written(spark, placed.groupBy("request_id", "blocks", "block").agg(F.collect_list("number").alias("numbers")), "domain-blocks")
    within = blocks.select(F.col("numbers").alias("x"), F.col("numbers").alias("y"))
    large = blocks.where("blocks > 1")
    left = large.select("request_id", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"), F.col("numbers").alias("x"))
    right = large.select("request_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("block"))).alias("i"), F.col("block").alias("j"), F.col("numbers").alias("y"))
    across = left.join(right, ["request_id", "i", "j"]).where("i < j").select("x", "y")
    pairs = within.select(F.explode("x").alias("a"), "y").select("a", F.explode(F.filter("y", lambda b: b > F.col("a"))).alias("b")).unionByName(
        across.select(F.explode("x").alias("x"), "y").select("x", F.explode("y").alias("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= min_requests)

    named_as = lambda k: frequent.select(F.col("number").alias(k), F.col("domain").alias(f"domain_{k}"), F.col("requests").alias(f"requests_{k}"))
    found = counts.join(named_as("a"), "a").join(named_as("b"), "b")
    in_order = F.col("domain_a") < F.col("domain_b")
    pick = lambda name, x, y: F.when(in_order, F.col(f"{name}_{x}")).otherwise(F.col(f"{name}_{y}"))
    lift = F.col("n").cast("double") * n_requests / (F.col("requests_a").cast("double") * F.col("requests_b"))
    return found.select(
        pick("domain", "a", "b").alias("domain_a"), pick("domain", "b", "a").alias("domain_b"), F.col("n").alias("requests"),
        pick("requests", "a", "b").alias("requests_a"), pick("requests", "b", "a").alias("requests_b"), lift.alias("lift")).where("lift > 1")


# Jobs over a folder of tables: each takes (spark, base folder).


def run_owner_entities(spark: SparkSession, base: str) -> DataFrame:
    return owner_entities(spark, read_table(spark, base, REQUESTS, ["request_id", "owner_id", "owner_name"]))


def run_cotargeted_domains(spark: SparkSession, base: str) -> DataFrame:
    return cotargeted_domains(spark, read_table(spark, base, DOMAINS, ["request_id", "domain"]))


# Expected-result SQL (DuckDB).
COTARGETED_DOMAINS_SQL = """
WITH p AS (SELECT DISTINCT request_id, domain FROM takedown_domains WHERE request_id IS NOT NULL AND domain <> ''),
     c AS (SELECT domain, count(*) AS n FROM p GROUP BY 1),
     pairs AS (SELECT x.domain AS domain_a, y.domain AS domain_b, count(*) AS requests
               FROM p x JOIN p y ON x.request_id = y.request_id AND x.domain < y.domain GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT domain_a, domain_b, requests, a.n AS requests_a, b.n AS requests_b,
       requests::DOUBLE * (SELECT count(DISTINCT request_id) FROM p) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN c a ON a.domain = domain_a JOIN c b ON b.domain = domain_b
WHERE requests::DOUBLE * (SELECT count(DISTINCT request_id) FROM p) / (a.n::DOUBLE * b.n) > 1"""
