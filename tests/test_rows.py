"""Arrow rows as plain values."""

from __future__ import annotations

import pyarrow as pa
import pytest

from noticeflow.operators.rows import batch_rows, column_values

PAIRS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))


@pytest.mark.parametrize("values, kind", [
    ([None, [], [{"name": "a", "value": None}], None, [{"name": "b", "value": "c"}, {"name": "b", "value": ""}]], PAIRS),
    ([[None], []], PAIRS),
    ([], PAIRS),
    ([None, "a", ""], pa.string()),
    ([b"\x00a", None], pa.binary()),
    ([1, None, 3], pa.int32()),
])
def test_values_are_those_of_arrow(values, kind):
    column = pa.array(values, kind)
    for part in (column, column[1:], column[:1]):
        assert column_values(part) == part.to_pylist()


def test_rows_of_a_batch():
    batch = pa.record_batch([pa.array([1, 2]), pa.array([[{"name": "a", "value": "b"}], None], PAIRS)], names=["n", "headers"])
    assert list(batch_rows(batch)) == [{"n": 1, "headers": [{"name": "a", "value": "b"}]}, {"n": 2, "headers": None}]
