"""Operators on documents that leave all other columns alone, whatever these are called."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def keeps_other_columns(*own: str, added: tuple[str, ...] = ()) -> Callable:
    """Let ``operator(spark, docs, ...)`` see only its ``own`` columns by name.

    For its duration the other columns of ``docs`` have numbered names, so that none can clash with those it uses inside.
    Columns that are called like those it adds are dropped, as it replaces them.  Names are compared as Spark does, without regard to case.
    """

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(spark: SparkSession, docs: DataFrame, *args: object, **options: object) -> DataFrame:
            inside = [c.lower() if c.lower() in own else f"other_{k}" for k, c in enumerate(docs.columns)]
            before = dict(zip(inside, docs.columns))
            replaced = [name for name, c in before.items() if c.lower() in added]
            result = operator(spark, docs.toDF(*inside).drop(*replaced), *args, **options)
            return result.toDF(*[before.get(c, c) for c in result.columns])

        return run

    return wrap
