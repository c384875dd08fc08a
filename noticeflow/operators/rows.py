"""Rows of Arrow batches as plain Python values, for tasks that handle one row at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def column_values(column: pa.Array) -> list:
    """What ``column.to_pylist()`` returns, several times faster for texts and for lists of structs such as HTTP headers.

    Texts are converted by way of numpy.  The fields of structs are converted as whole columns, and only then dealt out to the lists.
    """
    kind = column.type
    if pa.types.is_string(kind) or pa.types.is_binary(kind):
        return column.to_numpy(zero_copy_only=False).tolist()
    if not (pa.types.is_list(kind) and pa.types.is_struct(kind.value_type)):
        return column.to_pylist()
    structs = column.flatten()
    if structs.null_count or not kind.value_type.num_fields:
        return column.to_pylist()
    names = [field.name for field in kind.value_type]
    items = [dict(zip(names, values)) for values in zip(*map(column_values, structs.flatten()))]
    lists, start = [], 0
    for length in column.value_lengths().to_pylist():
        lists.append(None if length is None else items[start : start + length])
        start += length or 0
    return lists


def batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Each row of ``batch`` as a dict."""
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*map(column_values, batch.columns)))
