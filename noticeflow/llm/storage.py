"""Intermediate tables of a job, kept where every task can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noticeflow.session import fresh_dir


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread of files, not a
    recomputation of everything before them.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
