"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.session import written


def _lowest(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node.

    Written first, so that joins deal both sides anew and Spark can split a node with very many links.
    """
    return written(spark, edges.groupBy("node").agg(F.min("other").alias("low")), "lowest")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``, whose values can be of any type that has an order.

    ``component`` is the smallest node that can be reached.  Links with a null are ignored; a link of a node to itself only
    makes it known.

    Each round links all neighbours of a node to the smallest of them: first the larger neighbours, then the smaller ones.
    Long chains halve in every round.  It ends when every node is linked to its component alone.
    """
    links = written(spark, links.dropna().select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    edges, before = links.where("node > other"), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = _lowest(spark, both).withColumn("low", F.least("low", "node"))
        edges = written(spark, both.join(low, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct(), "links")
        low = _lowest(spark, edges)
        smaller = edges.join(low, "node").where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = written(spark, smaller.unionByName(low.withColumnRenamed("low", "other")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    known = links.select("node").unionByName(links.select(F.col("other").alias("node"))).distinct()
    return known.join(edges, "node", "left").select("node", F.coalesce("other", "node").alias("component"))
