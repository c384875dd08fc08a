"""Session-level helpers: where jobs keep the files they write.

Jobs that materialise intermediate tables (crawl results, ingest output,
archives) put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when a session has no such folder -- a test
or a laptop run -- does :func:`work_root` create one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or ``None`` if it has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def work_root(spark: SparkSession) -> str:
    """A folder shared by all tasks, taken from the session.

    If a local session names none, a fresh local folder is created and set as the
    checkpoint directory.  On a cluster that is an error, as no task would see another's files.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_root(spark) or root
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread of files, not a
    recomputation of everything before them.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
