"""Find near-duplicate documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.components import connected_components, merge
from noticeflow.llm.storage import written
from noticeflow.llm.words import ALPHANUMERIC, chunks, mixed, shingles, split
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import read_table

SIGNATURES = "doc_id long, n_shingles long, set_id binary, prefixes array<long>"


def prefix_length(trees: int, longest: int, similarity: float, recall: float) -> int:
    """The most signature values, up to ``longest``, that texts can be asked to share while enough pairs meet.

    Two signatures agree in one value with probability ``similarity``, and in
    a prefix of n values in at least one tree with 1 - (1 - similarity**n)**trees.
    """
    for n in range(longest, 0, -1):
        if 1 - (1 - similarity**n) ** trees >= recall:
            return n
    raise ValueError(f"{trees} trees can't reach a recall of {recall} at a similarity of {similarity}")


def _signatures(size: int, trees: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A document's set of shingles as a 128-bit id, and a hash of its MinHash signature's values in every tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mixed(np.arange(1, trees * length + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                values, first = shingles(split(chunk, ALPHANUMERIC), size)
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                if not len(full):
                    continue
                starts = first[:-1][full]
                short = mixed(values).astype(np.uint32)
                prefixes = np.zeros((trees, len(full)), dtype=np.uint64)
                for k, factor in enumerate(factors):
                    low = np.minimum.reduceat((short ^ (factor >> np.uint32(7))) * factor, starts)
                    prefixes[k // length] = mixed(prefixes[k // length] + low + np.uint64(1))
                ids = np.stack([np.add.reduceat(mixed(values + np.uint64(salt << 50)), starts) for salt in (1, 2)], axis=1)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(chunk.first, chunk.last - chunk.first).take(pa.array(full)),
                    "n_shingles": counts[full],
                    "set_id": pa.array([x.tobytes() for x in ids], pa.binary()),
                    "prefixes": pa.ListArray.from_arrays(
                        np.arange(0, trees * len(full) + 1, trees, dtype=np.int32), prefixes.T.reshape(-1).view(np.int64)),
                })

    return run


def _shingle_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                values, first = shingles(split(chunk, ALPHANUMERIC), size)
                rows = batch.slice(chunk.first, chunk.last - chunk.first).drop_columns("text")
                sets = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield rows.append_column("shingles", pa.array(sets, pa.binary()))

    return run


def linked_pairs(
    sets: list[np.ndarray], prefixes: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float
) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``left``, those of ``right`` after it that share a prefix and have at least this Jaccard similarity."""
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    present = np.zeros(len(values), dtype=bool)
    for i in left:
        others = right[right > i] if left is right else right
        others = others[(prefixes[others] == prefixes[i]).any(axis=1)]
        if not len(others):
            continue
        own = codes[ends[i] - sizes[i] : ends[i]]
        present[own] = True
        shared = np.array([np.count_nonzero(present[codes[ends[j] - sizes[j] : ends[j]]]) for j in others])
        present[own] = False
        near = shared >= similarity * (sizes[i] + sizes[others] - shared) - 1e-9
        if near.any():
            yield i, others[near]


def _verify(similarity: float) -> Callable[[pa.Table], pa.Table]:
    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("group", "low", "high", "tile", "rep")])
        keys = np.stack([rows[c].to_numpy() for c in ("group", "low", "high", "rep")], axis=1)
        once = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))  # a repeated row isn't a partner of its own
        rows, blocks = rows.filter(pa.array(once)), keys[once, :3]
        edges = [0, *(np.flatnonzero((blocks[1:] != blocks[:-1]).any(axis=1)) + 1), len(blocks)]
        reps, copies, tile = (rows[c].to_numpy() for c in ("rep", "copies", "tile"))
        links, roots = np.zeros(len(reps), dtype=np.int64), np.arange(len(reps))
        for first, last in zip(edges[:-1], edges[1:]):
            part = rows.slice(first, last - first)
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in part["shingles"]]
            prefixes = part["prefixes"].combine_chunks().flatten().to_numpy().reshape(last - first, -1)
            _, low, high = blocks[first]
            left = np.flatnonzero(tile[first:last] == low)
            right = left if low == high else np.flatnonzero(tile[first:last] == high)
            for i, others in linked_pairs(sets, prefixes, left, right, similarity):
                i, others = i + first, others + first
                links[i] += copies[others].sum()
                links[others] += copies[i]
                roots = merge(roots, np.full(len(others), i), others)
        linked = links > 0
        return pa.table({"rep": reps[linked], "n_links": links[linked], "root": reps[roots[linked]]})

    return verify


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    trees: int = 24,
    longest_prefix: int = 8,
    recall: float = 0.99,
    tile_docs: int = 512,
) -> DataFrame:
    """Group documents that share most of their word n-grams: ``doc_id, n_links, group_id, kept``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  Two documents are linked if the Jaccard similarity of their sets
    of ``shingle_words`` consecutive words is at least ``similarity``; a shorter text
    has one shingle of all its words.  ``n_links`` counts a document's direct
    partners, exact copies included; ``group_id`` is the smallest id reachable over
    links, and ``kept`` marks that document.  Documents without words, null
    texts among them, link with nothing.  Rows with equal ids count as one document of their
    group, and rows without an id are left out.

    1. Documents with the same set of shingles are one text from here on.
    2. Every text gets a MinHash signature of ``trees`` bands.  Texts that agree in a whole
       band are candidates.  All bands have the same number of values, the most with which pairs at the
       threshold meet with probability ``recall`` or more.
    3. Candidates that hang together form a pool, which is dealt to tiles of about ``tile_docs``.
       Each pair of tiles is compared on its own: pairs that share a prefix are verified on
       their whole sets of shingles.  Only a count and one link per text leave a task.
    """
    ship_package(spark)
    length = prefix_length(trees, longest_prefix, similarity, recall)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(spark, texts.mapInArrow(_signatures(shingle_words, trees, length), SIGNATURES), "signatures")
    # Written first, so that the join deals both sides anew and can split a text that very many documents hold.
    same = written(spark, signed.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("rep"), F.count_distinct("doc_id").alias("copies")), "texts")
    members = written(
        spark, signed.select("doc_id", "set_id", "n_shingles").distinct().join(same, ["set_id", "n_shingles"]).select("doc_id", "rep", "copies"), "members")

    reps = signed.join(members.where("doc_id = rep"), "doc_id").select("rep", "copies", "prefixes").dropDuplicates(["rep"])
    placed = reps.select("rep", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = placed.groupBy("tree", "prefix").agg(F.min("rep").alias("head"), F.max("rep").alias("tail")).where("head < tail")
    candidates = placed.join(shared, ["tree", "prefix"]).where("rep > head").select(F.col("rep").alias("a"), F.col("head").alias("b"))
    pools = connected_components(spark, candidates).select(F.col("id").alias("rep"), F.col("component_id").alias("group"))
    tiles = pools.groupBy("group").agg(F.ceil(F.count("*") / tile_docs).alias("tiles"))
    pooled = pools.join(tiles, "group").join(reps, "rep").withColumn("tile", F.pmod(F.xxhash64("rep"), "tiles"))
    sets = (
        pooled.join(texts.withColumnRenamed("doc_id", "rep"), "rep")
        .select("text", "rep", "copies", "prefixes", "group", "tiles", "tile")
    )
    sets = written(spark, sets.mapInArrow(
        _shingle_sets(shingle_words),
        "rep long, copies long, prefixes array<long>, group long, tiles long, tile long, shingles binary"), "shingles")
    # Small pools share a task, so that there aren't more tasks than work.
    n_tasks = sets.agg(F.ceil(F.sum("tiles") / (4 * tile_docs))).first()[0] or 1
    dealt = (
        sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .withColumn("task", F.pmod(F.xxhash64("group", "low", "high"), F.lit(n_tasks)))
        .drop("other", "tiles")
    )
    found = written(spark, dealt.groupBy("task").applyInArrow(_verify(similarity), "rep long, n_links long, root long"), "links")
    groups = written(spark, connected_components(spark, found.select(F.col("rep").alias("a"), F.col("root").alias("b"))), "groups")
    counts = written(spark, found.groupBy("rep").agg(F.sum("n_links").alias("partners")), "partners")
    grouped = (
        members.join(counts, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
        .select("doc_id", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "rep").alias("group_id"))
    )
    group = F.coalesce("group_id", "doc_id")
    return texts.select("doc_id").distinct().join(grouped, "doc_id", "left").select(
        "doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("group_id"), (group == F.col("doc_id")).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark, read_table(spark, folder, "documents", ["doc_id", "text"]))
