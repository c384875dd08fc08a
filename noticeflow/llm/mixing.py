"""Draw a training mix in which every source has its target share of words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.names import keeps_other_columns
from noticeflow.llm.storage import written
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import read_table

EPSILON = 1e-9


def flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and their sum weighted by size stay as they are.

    Three undecided documents at a time move along the one direction that
    changes neither total, up or down as far as the first of them is decided.
    The odds of the two ways make each document's expected chance its first
    one.  At most two documents stay undecided, unless sizes are equal.
    """
    chances = chances.tolist()
    sizes = sizes.tolist()
    draws = iter(rng.random(len(chances) + 1).tolist())
    open_: list[int] = []
    for k, chance in enumerate(chances):
        if not EPSILON < chance < 1 - EPSILON:
            chances[k] = float(round(chance))
            continue
        open_.append(k)
        if len(open_) == 3:
            a, b, c = (sizes[i] for i in open_)
            move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
            open_ = _step(chances, open_, move, next(draws))
    return np.array(chances)


def _step(chances: list[float], at: list[int], move: tuple[float, ...], draw: float) -> list[int]:
    """Take one step along ``move``; returns which of the documents are still undecided."""
    up = min((1 - chances[i] if m > 0 else chances[i]) / abs(m) for i, m in zip(at, move) if m)
    down = min((chances[i] if m > 0 else 1 - chances[i]) / abs(m) for i, m in zip(at, move) if m)
    step = up if draw * (up + down) < down else -down
    for i, m in zip(at, move):
        chances[i] += step * m
        if chances[i] < EPSILON or chances[i] > 1 - EPSILON:
            chances[i] = float(round(chances[i]))
    return [i for i in at if 0 < chances[i] < 1]


def land(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Decide the last documents: first keep only the total size, then none."""
    values, sizes = chances.tolist(), sizes.tolist()
    open_ = [i for i, c in enumerate(values) if 0 < c < 1]
    while len(open_) > 1:
        i, j, *rest = open_
        move = (float(sizes[j]), -float(sizes[i])) if sizes[i] and sizes[j] else (1.0, -1.0)
        open_ = _step(values, [i, j], move, rng.random()) + rest
    for i in open_:
        values[i] = float(rng.random() < values[i])
    return np.array(values)


def _decide(seed: int, last: bool, keep: tuple[str, ...]) -> Callable[[pa.Table], pa.Table]:
    def decide(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "size", *keep)])
        key = [seed, rows["source_no"][0].as_py(), rows["block"][0].as_py()]
        rng = np.random.default_rng(key)
        sizes = rows["size"].to_numpy()
        chances = rows["chance"].to_numpy()
        # In random order neighbours in the corpus don't exclude each other.
        order = rng.permutation(len(sizes))
        moved = np.empty(len(sizes))
        moved[order] = flight(sizes[order], chances[order], rng)
        if last:
            moved = land(sizes, moved, rng)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(moved))

    return decide


def source_targets(sizes: dict[str | None, int], weights: list[float], share: float, most: float) -> dict[str | None, float]:
    """Split ``share`` of all words among the sources by weight.

    Weights go to the sources by name, null last, again and again from the
    first.  No target exceeds ``most`` times its source's size: the excess goes
    to the other sources by weight until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_docs: int = 2_000,
    seed: int = 0,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How often a training mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    A document's size is its number of words between white space.  Each source
    has a target (see :func:`source_targets`), and each of its documents the
    same expected number of copies, target by source size.  The whole part of
    that is certain.  The fraction is decided by balanced sampling: blocks of a
    source's documents each settle all but two documents with their totals of
    words and documents unchanged; what is left over meets in new blocks until
    one block per source remains, which settles the last.  The words taken from
    a source thus miss its target by no more than about one document.

    Reruns give the same mix, however rows are partitioned.  Null texts have
    size 0 and a null source is a source of its own.  Rows with equal ids are
    documents of their own.  The result also has the columns ``keep`` of ``docs``, by
    which rows with equal ids and sizes are put in order.
    """
    ship_package(spark)
    sized = written(
        spark,
        docs.select("doc_id", F.col("source").cast("string").alias("source"),
                    F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"), *keep),
        "sizes",
    )
    # One row per source, of which a corpus has few beside its documents.
    totals = {r.source: (r.size, r.n) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: size for s, (size, _) in totals.items()}, list(weights), share, most)
    numbers = {s: i for i, s in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    plan = spark.createDataFrame(
        [(numbers[s], s, size, float(targets[s]), targets[s] / size if size else 0.0, n) for s, (size, n) in totals.items()],
        "source_no int, source string, source_size long, target double, rate double, n_docs long",
    )
    planned = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    columns = ["doc_id", "source_no", "size", "chance", "block", *keep]
    open_ = planned.selectExpr("doc_id", "source_no", "size", "rate - floor(rate) as chance", "n_docs", *keep)
    blocks = max([-(-n // block_docs) for _, n in totals.values()], default=1)
    settled = None
    while True:
        # Ids alone place a document, so that reruns agree.
        n_blocks = F.ceil(F.col("n_docs") / block_docs) if settled is None else F.lit(blocks)
        dealt = open_.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(blocks)), n_blocks).cast("long")).select(columns)
        schema = dealt.schema
        moved = written(spark, dealt.groupBy("source_no", "block").applyInArrow(_decide(seed, blocks == 1, keep), schema), "mix")
        done = moved.where("chance in (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        if blocks == 1:
            break
        open_ = moved.where("chance not in (0, 1)")
        blocks = -(-2 * blocks // block_docs)
    extra = settled.select("doc_id", "source_no", "size", F.col("chance").cast("long").alias("extra"), *keep)
    return extra.join(plan, "source_no").select(
        "doc_id", "source", "size", "source_size", "target", (F.floor("rate") + F.col("extra")).alias("copies"), *keep)


@keeps_other_columns("doc_id", "text", "source", added=("size", "source_size", "target", "copies"))
def draw_mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that a training mix takes, with all their columns and ``size, source_size, target, copies``.

    See :func:`mix_sources`.  ``copies`` is at least 1: documents that the mix doesn't take are left out.  Columns
    of ``docs`` that already have the added names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    # Ids may repeat or be null, so each row gets a number, which only stays the same once written.
    rows = written(spark, docs.drop(*added, "_text").withColumn("_row", F.monotonically_increasing_id()), "numbered")
    mix = mix_sources(spark, rows.withColumn("_text", F.xxhash64("text")), keep=("_text", "_row"))
    return rows.join(mix.where("copies > 0").select("_row", *added), "_row").drop("_row")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    mix = mix_sources(spark, read_table(spark, folder, "documents", ["doc_id", "text", "source"]))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
