"""Joining domain rows to their request rows.

The two exports do not always agree on the type of ``request_id`` (for
example ``bigint`` against ``decimal(20,0)`` for unsigned 64-bit ids).  The
domains key is cast to the requests key type before joining; under ANSI mode a
value that cannot convert fails the job instead of silently becoming null.

Both sides grow with the data, so no broadcast hint is given: Spark plans a
shuffle join on the key, and adaptive execution turns it into a broadcast at
run time only when a side is measured to be small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Adaptive execution sizes tasks by compressed bytes.  Ids and repeated names compress so well that a task could get millions of pairs.
ROWS_PER_TASK = 250_000


def align_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` with ``key`` cast to the type it has in ``right``."""
    target = right.schema[key].dataType
    if left.schema[key].dataType == target:
        return left
    return left.withColumn(key, F.col(key).cast(target))


def join_domains_requests(domains: DataFrame, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Inner equi-join of domain rows to request rows on ``key``.

    Null keys never match, orphans on either side drop, and an id with ``m``
    domain rows and ``n`` request rows gives ``m * n`` rows.
    """
    domains = align_key(domains, requests, key)
    return domains.join(requests, key, "inner")


def small_tasks(rows: DataFrame) -> int:
    """Number of tasks that gives each ``ROWS_PER_TASK`` rows.  Counting the rows of a whole Parquet table reads only its footers."""
    return max(1, math.ceil(rows.count() / ROWS_PER_TASK))


def join_in_small_tasks(domains: DataFrame, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """:func:`join_domains_requests` for reports that keep many distinct values of the pairs in memory.

    Large tables get one task per ``ROWS_PER_TASK`` domain rows, so that a task needs no more memory as they grow.
    """
    tasks = small_tasks(domains)
    domains = align_key(domains, requests, key)
    if tasks > 1:
        # Null keys match nothing, and would all go to one task.
        domains, requests = (df.where(F.col(key).isNotNull()).repartition(tasks, key) for df in (domains, requests))
    return join_domains_requests(domains, requests, key)


def left_join(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join on ``key``, in which rows of ``left`` without a key are spread over tasks by another column.

    Spark sends all null keys of a shuffled left join to one task.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(spread_by)).otherwise(F.lit(0).cast("bigint"))
    # Always 0.  Spark would take a plain 0 out of the join's keys, and with it what spreads the rows.
    zero = F.pmod(F.xxhash64(key), F.lit(1).cast("bigint"))
    return left.withColumn("_spread", spread).join(right.withColumn("_spread", zero), [key, "_spread"], "left").drop("_spread")
