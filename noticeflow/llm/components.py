"""Groups of linked rows: connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.storage import written


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the links ``a[i]``-``b[i]`` to ``roots``, which holds the smallest index of each node's group so far."""
    roots = roots.copy()
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        open_links = low < high
        if not open_links.any():
            return roots
        np.minimum.at(roots, high[open_links], low[open_links])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``; ``component_id`` is the smallest id of its group.

    Each round points the larger neighbours of every id at its smallest
    neighbour, then the smaller ones, until nothing changes.  A round is two
    aggregations and joins whatever the shape of the graph; its links are
    written to the shared folder, so a lost executor never sets the job back by
    more than a round.  Rows with a null id and links of an id to itself are
    ignored.
    """
    ordered = links.dropna().select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = written(spark, ordered.where("u > v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = written(spark, larger.distinct(), "links")
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        smaller = edges.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = written(spark, smaller.union(lowest).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(edges.select("v", "v").distinct())
