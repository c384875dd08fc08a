"""Find near-duplicate embeddings by comparing all vectors that share a label."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.components import connected_components, merge
from noticeflow.llm.storage import written
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import read_table

LEVELS = 127  # of an 8-bit code on either side of zero
STRIP = 512  # vectors compared with a whole tile at once
# Rounding of a product of unit vectors in single precision, far above its real size.
SLACK = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the length of what each vector loses by them."""
    scales = np.abs(unit).max(axis=1) / LEVELS
    codes = np.rint(unit / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit - codes * scales[:, None], axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``a`` and ``b`` (unit vectors) with cosine of at least ``threshold``, strip by strip.

    With x = x' + e and y = y' + f, where x' and y' are the coded vectors,
    xy differs from x'y' by ey' + xf, so by no more than |e||y'| + |f|, and
    |y'| <= 1 + |f|.  Only pairs whose coded product comes within this bound of
    the threshold, or above it, are multiplied in double precision.
    """
    codes_a, scales_a, lost_a = quantise(a)
    codes_b, scales_b, lost_b = quantise(b)
    # Products of codes are whole numbers below 2**24, which single precision holds exactly for up to 1,040 dimensions.
    wide_b = codes_b.astype(np.float32).T
    for first in range(0, len(a), STRIP):
        rows = slice(first, first + STRIP)
        near = (codes_a[rows].astype(np.float32) @ wide_b) * scales_a[rows, None].astype(np.float32)
        near *= scales_b.astype(np.float32)
        near += (lost_a[rows, None] * (1 + lost_b.max(initial=0))).astype(np.float32)
        near += lost_b.astype(np.float32)
        i, j = np.nonzero(near >= threshold - SLACK)
        i += first
        for part in range(0, len(i), 1 << 17):
            p, q = i[part : part + (1 << 17)], j[part : part + (1 << 17)]
            exact = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
            yield p[exact], q[exact]


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        vectors = rows["vector"].combine_chunks()
        unit = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        unit = unit / np.abs(unit).max(axis=1)[:, None]
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        tile, low, high = rows["tile"].to_numpy(), rows["low"][0].as_py(), rows["high"][0].as_py()
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        links, roots = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for i, j in similar_pairs(unit[left], unit[right], threshold):
            i, j = left[i], right[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            roots = merge(roots, i, j)
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "n_links": links[linked], "root": ids[roots[linked]]})

    return compare


def embedding_near_duplicates(
    spark: SparkSession, vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 4096
) -> DataFrame:
    """Group vectors whose cosine is at least ``threshold``: ``vec_id, n_links, component_id, kept``.

    Only vectors with the same non-null ``label`` and dimension are compared,
    each with all others, by cosine in double precision.  ``n_links`` counts a
    vector's direct partners, ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks that vector.  Vectors that are null, empty or all zero,
    or hold null or non-finite components, link with nothing.  Ids are expected
    to be unique; rows with equal ids are compared like others and share their
    links in one result row.  Rows without an id are left out.

    A label's vectors are dealt to tiles of about ``tile_rows``, and every pair of
    tiles is a task of its own, so a label that holds a third of all rows spreads
    over the cluster.  A task returns a count and one link per vector, never its pairs.
    The work grows with the square of a label's size, as an exact search in
    such spaces must; finer labels make it cheaper.
    """
    ship_package(spark)
    value = F.col("embedding")
    usable = (
        F.col("label").isNotNull() & (F.size(value) > 0)
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", F.size(value).alias("size")).alias("space"),
        value.cast("array<double>").alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    used = rows.where("usable")
    tiles = used.groupBy("space").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    dealt = (
        used.join(tiles, "space")
        .withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select("vec_id", "vector", "space", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )
    found = written(
        spark, dealt.groupBy("space", "low", "high").applyInArrow(_compare(threshold), "vec_id long, n_links long, root long"), "links")
    groups = connected_components(spark, found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id").distinct().join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"))
    )


def run_embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return embedding_near_duplicates(spark, read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]))
