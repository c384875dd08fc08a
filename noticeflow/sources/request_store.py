"""A stored table of takedown requests, one row per id, that newer exports update in place.

The table is cut into parts by ranges of ``request_id``.  Ids ascend with time, so an export's new requests fall into few parts.
An update writes those parts anew and leaves all other files alone.  Spark swaps the new parts in when all of
them are written.  An update that stops before is simply repeated: it finds what still differs.

The size of the ranges is part of the folder names (``ids_per_part=.../part=...``), so a store always knows its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions.validation import REQUEST_COLUMNS
from noticeflow.session import written

IDS_PER_PART = 250_000
WIDTH, PART = "ids_per_part", "part"


def _part(width: Column | int) -> Column:
    return F.floor(F.col("request_id") / width).cast("long")


def _write(rows: DataFrame, path: str, mode: str) -> None:
    writer = rows.write.partitionBy(WIDTH, PART).mode(mode).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, compression="zstd")


def create_store(requests: DataFrame, path: str, ids_per_part: int = IDS_PER_PART) -> None:
    """Write ``requests``, one row per ``request_id``, as a new store.  ``path`` must not exist yet."""
    placed = requests.select(*REQUEST_COLUMNS, F.lit(ids_per_part).cast("long").alias(WIDTH), _part(ids_per_part).alias(PART))
    _write(placed.repartition(PART), path, "errorifexists")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(path)
    return rows.select(*REQUEST_COLUMNS, F.col(WIDTH).cast("long").alias(WIDTH), F.col(PART).cast("long").alias(PART))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored requests."""
    return _stored(spark, path).select(*REQUEST_COLUMNS)


def refresh_store(spark: SparkSession, path: str, export: DataFrame) -> DataFrame:
    """Bring the store at ``path`` up to date with ``export``, and return what changed.

    ``export`` has one row per ``request_id``.  Ids that aren't stored are inserted, rows that differ in any column are
    replaced (null equals null, text is compared exactly), and all others stay, those missing from the export included.  An empty store takes
    ranges of the usual size.

    Returned is one row per change: ``request_id``, ``action`` (``inserted`` or ``updated``) and ``changed_columns``, in the table's order.
    """
    stored = _stored(spark, path)
    first = stored.select(WIDTH).first()
    width = first[0] if first else IDS_PER_PART
    others = REQUEST_COLUMNS[1:]
    old = stored.select("request_id", F.struct(*others).alias("old"))
    new = export.select("request_id", F.struct(*others).alias("new"))
    differs = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in others]
    changed = F.when(F.col("old").isNotNull(), F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    changes = new.join(old, "request_id", "left").select(
        "request_id", F.when(F.col("old").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("action"), changed.alias("changed_columns"), "new")
    changes = written(spark, changes.where("action = 'inserted' or size(changed_columns) > 0").withColumn(PART, _part(width)), "request-changes")
    touched = written(spark, changes.select(PART).distinct(), "changed-parts")
    if not touched.isEmpty():
        kept = stored.join(touched, PART, "left_semi").join(changes.select("request_id"), "request_id", "left_anti")
        rows = kept.select(*REQUEST_COLUMNS, PART).unionByName(changes.select("request_id", "new.*", PART))
        # Written to the side first: the store is only touched once its new parts are complete.
        rows = written(spark, rows.select(*REQUEST_COLUMNS, F.lit(width).cast("long").alias(WIDTH), PART), "new-parts")
        _write(rows.repartition(PART), path, "overwrite")
    return changes.select("request_id", "action", "changed_columns")
