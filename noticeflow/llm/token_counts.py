"""Count the tokens of every document in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.llm.storage import written
from noticeflow.shipping import ship_package
from noticeflow.sources.warc import filesystem

BLOCK_TOKENS = 1 << 22
GROUP_BLOCKS = 1024


def _ends(end: int, dtype: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The places of all end tokens in each block of a file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(dtype).itemsize
        for batch in batches:
            for path, block, first, last in zip(*(batch[c].to_pylist() for c in ("path", "block", "first", "last"))):
                files, where = filesystem(path)
                with files.open_input_file(where) as source:
                    tokens = np.frombuffer(source.read_at((last - first) * width, first * width), dtype=dtype)
                if len(tokens) != last - first:
                    raise OSError(f"{path} has fewer tokens than listed")
                yield pa.record_batch({"path": [path], "block": [block], "ends": pa.array([np.flatnonzero(tokens == end) + first], pa.list_(pa.int64()))})

    return run


def document_tokens(
    spark: SparkSession, files: DataFrame, end: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS, group_blocks: int = GROUP_BLOCKS
) -> DataFrame:
    """One row per document in ``files(path, n_tokens)``: ``path, document, first_token, n_tokens``.

    A token file is a plain sequence of ids of type ``dtype``, in which ``end`` closes
    every document.  ``document`` counts the documents of a file from 0, and ``n_tokens``
    leaves out the closing id.  Tokens after the last ``end`` are a document too, while an
    empty file has none.  Rows without a path or a number are left out, and repeated ones count once.

    Files are searched in blocks of ``block_tokens``, each for itself, so that a single large file uses the whole
    cluster.  How many documents end before a block, and where the last one did, comes from a prefix scan in two
    steps: over groups of ``group_blocks`` blocks, then over the blocks of each group.  Only a block's
    count and last place take part in it.
    """
    ship_package(spark)
    files = files.select("path", F.col("n_tokens").cast("long").alias("size")).where("path is not null and size > 0").distinct()
    blocks = files.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / block_tokens))).alias("block"))
    blocks = blocks.select(
        "path", "block", (F.col("block") * block_tokens).alias("first"), F.least("size", (F.col("block") + 1) * block_tokens).alias("last"))
    # A row is a block to read, so rows are dealt by number and not by their few bytes.
    n_tasks = max(1, min(blocks.count(), 100 * spark.sparkContext.defaultParallelism))
    found = written(spark, blocks.repartition(n_tasks, "path", "block").mapInArrow(_ends(end, dtype), "path string, block long, ends array<long>"), "ends")

    scanned = found.select(
        "path", "block", F.floor(F.col("block") / group_blocks).alias("part"), F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last_end"))
    earlier_parts = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("path", "part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = scanned.groupBy("path", "part").agg(F.sum("n").alias("n"), F.max("last_end").alias("last_end")).select(
        "path", "part", F.sum("n").over(earlier_parts).alias("part_before"), F.max("last_end").over(earlier_parts).alias("part_end"))
    before = scanned.withColumns({"n_before": F.sum("n").over(earlier_blocks), "end_before": F.max("last_end").over(earlier_blocks)}).join(parts, ["path", "part"])
    zero = F.lit(0).cast("long")
    before = before.select(
        "path", "block", (F.coalesce("n_before", zero) + F.coalesce("part_before", zero)).alias("n_before"),
        F.coalesce("end_before", "part_end", F.lit(-1).cast("long")).alias("end_before"))

    closed = found.join(before, ["path", "block"]).select("path", "n_before", "end_before", "ends", F.posexplode("ends").alias("k", "at"))
    first = F.coalesce(F.get("ends", F.col("k") - 1), "end_before") + 1
    closed = closed.select("path", (F.col("n_before") + F.col("k")).alias("document"), first.alias("first_token"), (F.col("at") - first).alias("n_tokens"))
    totals = scanned.groupBy("path").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last_end"), F.lit(-1).cast("long")) + 1).alias("first_token"))
    rest = files.join(totals, "path").select("path", "document", "first_token", (F.col("size") - F.col("first_token")).alias("n_tokens"))
    return closed.unionByName(rest.where("n_tokens > 0"))
