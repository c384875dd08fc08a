"""Whiten embeddings: rotate them to their main directions and give each the same spread."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.storage import written
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import read_table

SCALE = 256
MAX_PASSES = 8
BATCH_ROWS = 4096
_DONE = 1e-12  # of a direction's spread, next to which it has none


class Whitening(NamedTuple):
    """What turns grid vectors x into whitened ones: ``(x - sums / n) @ directions``."""

    n: int  # distinct grid vectors that were learned from
    sums: tuple[int, ...]  # of each of their dimensions
    directions: np.ndarray  # one column per component
    explained: np.ndarray  # each component's share of the total variance
    identity_error: float  # largest difference between the whitened vectors' covariance and the identity


def grid(vector: Column, scale: int = SCALE) -> Column:
    """A vector's entries as whole steps of ``1 / scale``, or null if it is null, empty or has an entry that is null or not finite."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _gram(mean: np.ndarray, factors: list[np.ndarray], directions: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of products of all pairs of columns, then of columns, over a task's centred rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for k in range(0, len(batch), BATCH_ROWS):
                rows = _matrix(batch.slice(k, BATCH_ROWS)) - mean
                for factor in factors:  # solves rows = solved @ factor, with an upper triangular factor
                    rows = np.linalg.solve(factor.T, rows.T).T
                if directions is not None:
                    rows = rows @ directions
                total = total + np.concatenate([(rows.T @ rows).reshape(-1), rows.sum(axis=0)])
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"sums": pa.array([total], pa.list_(pa.float64()))})

    return run


def _summed(fit: DataFrame, n: int, mean: np.ndarray, factors: list[np.ndarray], directions: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The mean product of each pair of columns, and the mean of each column, of the transformed rows."""
    parts = fit.mapInArrow(_gram(mean, factors, directions), "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
    # One row per pair of dimensions.
    sums = np.array([r.value for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()]) / n
    width = len(mean) if directions is None else directions.shape[1]
    return sums[: width * width].reshape(width, width), sums[width * width :]


def _triangular(fit: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """A square factor R of the centred rows X: X = QR, with Q's columns orthogonal and of mean square 1.

    Each pass measures the products of Q's columns, Q = X inv(R), and takes their Cholesky factor into R.  A small shift
    keeps the factor from failing where columns depend on each other almost or wholly; another pass then corrects it.
    Directions without any spread stay without.
    """
    width = len(mean)
    factors: list[np.ndarray] = []
    while True:
        gram, _ = _summed(fit, n, mean, factors)
        values, vectors = np.linalg.eigh(gram)
        rank = values > _DONE * max(values[-1], 1e-300)
        if (factors and np.abs(values[rank] - 1).max() < 1e-10) or len(factors) == MAX_PASSES:
            # What is left to correct, and nothing where there is no spread.
            last = (vectors * np.sqrt(np.where(rank, values, 0))) @ vectors.T
            break
        if not rank.any():
            return np.zeros((width, width))
        shift = 0.0 if values[0] > 0.1 else 11 * width * (width + 1) * np.finfo(float).eps * values[-1]
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
    for factor in reversed(factors):
        last = last @ factor
    return last


def learn_whitening(spark: SparkSession, vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from the distinct values of ``vectors(x)``, arrays of whole numbers of one length; ``None`` if there are none.

    Components are the directions of the largest variance, in falling order.  Directions without variance are none,
    so there may be fewer than asked for.
    """
    ship_package(spark)
    fit = written(spark, vectors.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    if not n:
        return None
    sums = fit.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum(F.col("c").cast("decimal(38,0)")).alias("c")).orderBy("at").collect()
    sums = tuple(int(r.c) for r in sums)
    mean = np.array([s / n for s in sums])
    _, spread, rotation = np.linalg.svd(_triangular(fit, n, mean))
    kept = np.flatnonzero(spread**2 > _DONE * max(spread[0] ** 2, 1e-300))[:components]
    directions = rotation[kept].T / spread[kept]
    error = 0.0
    if len(kept):
        products, means = _summed(fit, n, mean, [], directions)
        error = float(np.abs(products - np.outer(means, means) - np.eye(len(kept))).max())
    return Whitening(n, sums, directions, spread[kept] ** 2 / max((spread**2).sum(), 1e-300), error)


def _whiten(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    mean = np.array([s / model.n for s in model.sums])
    highest = max(map(abs, model.sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from decimal import Decimal

        for batch in batches:
            for k in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(k, BATCH_ROWS)
                x = _matrix(part)
                bound = model.n * max(abs(int(x.min())), abs(int(x.max()))) + highest
                exact = np.int64 if bound * bound * x.shape[1] < 1 << 63 else object  # Python's integers have no limit
                far = ((x.astype(exact) * model.n - np.array(model.sums, dtype=exact)) ** 2).sum(axis=1)
                whitened = (x - mean) @ model.directions
                yield pa.record_batch({
                    "vec_id": part["vec_id"], "deviation": pa.array([Decimal(int(v)) if v < 10**38 else None for v in far], pa.decimal128(38, 0)),
                    "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1], whitened.reshape(-1))})

    return run


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 4, scale: int = SCALE) -> tuple[DataFrame, Whitening | None]:
    """Whitened ``vectors(vec_id, embedding)`` as ``vec_id, deviation, whitened``, and the :class:`Whitening` learned from them.

    Vectors are first put on a grid with ``scale`` steps per unit, so that tiny differences don't matter, and each
    grid vector is learned from once, however often it occurs.  ``whitened`` has up to ``components`` values, uncorrelated and of variance 1
    over the distinct vectors.  ``deviation`` is the exact square of a vector's distance from the mean, times the
    square of their number; null if it has more than 38 digits.

    Left out are vectors that are null, empty or hold an entry that is null or not finite, and those whose length isn't the most
    common one.  Repeated rows and rows without a ``vec_id`` stay; other columns don't.  Entries beyond 64 bits on the grid
    become the largest such number.
    """
    ship_package(spark)
    on_grid = vectors.select("vec_id", grid(F.col("embedding"), scale).alias("x")).where("x is not null")
    # One row per length.
    length = on_grid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    on_grid = on_grid.where(F.size("x") == (length.length if length else 0))
    model = learn_whitening(spark, on_grid, components)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    if model is None:
        return spark.createDataFrame([], schema), None
    return on_grid.mapInArrow(_whiten(model), schema), model


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable vector of ``embeddings`` and component, with what the component explains and how exact the whitening is."""
    rows, model = whiten(spark, read_table(spark, folder, "embeddings", ["vec_id", "embedding"]))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]) if model is not None else F.array().cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
