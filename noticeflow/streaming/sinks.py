"""Exactly-once result tables for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same
batch id.  Both table kinds below key what they write by that id, so a replay
overwrites its own earlier attempt instead of adding to it:

* :class:`BatchAppendTable` -- each batch's rows go to ``<path>/batch=<id>``;
  the table is the union of all batches.  Used for row streams (ingest,
  decoded archives, crawl outcomes).
* :class:`VersionedTable` -- each batch writes a full new version to
  ``<path>/v=<id>``; readers take the newest complete version.  Used for
  small aggregates (monthly counts, shares, top lists) that are rewritten or
  merged per batch.  Versions are small; pruning old ones is left to the
  table's owner.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from noticeflow.sources.warc import filesystem


def _versions(path: str) -> list[int]:
    fs, where = filesystem(path)
    if fs.get_file_info(where).type == pafs.FileType.NotFound:
        return []
    found = []
    for entry in fs.get_file_info(pafs.FileSelector(where)):
        name = entry.base_name
        if entry.type == pafs.FileType.Directory and name.startswith("v="):
            done = fs.get_file_info(f"{entry.path}/_SUCCESS").type != pafs.FileType.NotFound
            if done:
                found.append(int(name[2:]))
    return sorted(found)


class VersionedTable:
    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a version as one file.  Only its rows are brought together; ``coalesce(1)`` would have one task do all the work before them, the stream's state included."""
        df.repartition(1).write.mode("overwrite").parquet(f"{self.path}/v={batch_id:012d}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Newest complete version (older than ``before`` if given); empty if none."""
        versions = [v for v in _versions(self.path) if before is None or v < before]
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]:012d}")

    def merge_counts(self, batch: DataFrame, batch_id: int, keys: list[str], count_cols: list[str]) -> None:
        """New version = previous version + ``batch`` counts, summed by ``keys``."""
        prev = self.read(batch.sparkSession, before=batch_id)
        both = prev.select(*keys, *count_cols).unionByName(batch.select(*keys, *count_cols))
        merged = both.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in count_cols])
        self.write(merged, batch_id)


class BatchAppendTable:
    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        fs, where = filesystem(self.path)
        if fs.get_file_info(where).type == pafs.FileType.NotFound:
            return spark.createDataFrame([], self.schema)
        df = spark.read.schema(StructType(self.schema.fields + [StructField("batch", LongType())])).parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch") < before)
        return df.drop("batch")
