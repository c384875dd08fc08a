"""Grouping operators shared by the reports.

* Distinct counts where a null id is one more value.  ``count(DISTINCT x)``
  skips nulls; wrapping the id in a struct makes the null a value.  Spark plans
  a distinct count as a dedupe on (group, id) followed by a count per group, so
  the first shuffle is keyed by the id as well and a hot group (one sender
  with a third of all notices) is spread over every partition.
* Top-N with a total order: count descending, then the group key ascending in
  binary order with null first.  ``orderBy(...).limit(n)`` becomes a
  ``TakeOrderedAndProject``: each task keeps only its best ``n`` rows.
* Share of a group: a value divided by its group's sum, via a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_distinct_with_null(c: Column | str) -> Column:
    """Distinct values of ``c``, counting null as one value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(F.struct(c))


def distinct_by_group(
    df: DataFrame, group_cols: Sequence[str], id_col: str, out: str = "request_count"
) -> DataFrame:
    """Distinct ids per group; null groups and a null id both count."""
    return df.groupBy(*group_cols).agg(count_distinct_with_null(id_col).alias(out))


def rows_by_group(df: DataFrame, group_cols: Sequence[str], out: str = "row_count") -> DataFrame:
    """Rows per group, repeats included."""
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(out))


def top_n(df: DataFrame, count_col: str, key_cols: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the highest ``count_col``; ties by key, null first."""
    order = [F.desc(count_col)] + [F.asc_nulls_first(k) for k in key_cols]
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame,
    partition_cols: Sequence[str],
    count_col: str,
    key_cols: Sequence[str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` best rows of every partition, numbered from 1."""
    order = [F.desc(count_col)] + [F.asc_nulls_first(k) for k in key_cols]
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def share_of_group(value: str, group_cols: Sequence[str]) -> Column:
    """``value`` divided by its sum over rows with the same ``group_cols``."""
    total = F.sum(value).over(Window.partitionBy(*group_cols))
    return F.col(value).cast("double") / total
