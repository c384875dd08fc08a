"""An update rewrites only the parts of the stored table that hold a change, and a second one changes nothing."""

from __future__ import annotations

import glob
import os

from noticeflow.plans.integrity import RAW_REQUEST_SCHEMA, merge_request_reexports, with_stored_position
from noticeflow.session import fresh_dir
from noticeflow.sources.request_store import create_store, read_store, refresh_store
from noticeflow.sources.tables import table_path


def files(path: str) -> dict[str, int]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def row(k: int, removed: int | None = 1, name: str | None = "owner") -> tuple:
    return (k, "2020-01-01T00:00:00Z", "u", 1, name, 1, "r", removed, 0, 0, 0, False)


def test_only_changed_parts_are_written(spark):
    path = fresh_dir(spark, "store")
    frame = lambda rows: spark.createDataFrame(rows, RAW_REQUEST_SCHEMA)
    create_store(frame([row(k) for k in range(40)]), path, ids_per_part=10)
    before = files(path)
    assert len(before) == 4
    export = frame([row(k) for k in range(12)] + [row(12, None), row(13, 5, None)] + [row(k) for k in range(14, 30)] + [row(47)])
    changes = {r.request_id: (r.action, r.changed_columns) for r in refresh_store(spark, path, export).collect()}
    assert changes == {12: ("updated", ["urls_removed"]), 13: ("updated", ["owner_name", "urls_removed"]), 47: ("inserted", [])}
    after = files(path)
    changed = {f.split("part=")[-1].split("/")[0] for f in set(before) ^ set(after)}
    assert changed == {"1", "4"} and all(after[f] == before[f] for f in set(before) & set(after))
    stored = {r.request_id: (r.urls_removed, r.owner_name) for r in read_store(spark, path).collect()}
    assert len(stored) == 41 and stored[12] == (None, "owner") and stored[13] == (5, None) and stored[35] == (1, "owner")
    assert refresh_store(spark, path, export).count() == 0 and files(path) == after


def test_store_ends_as_the_merged_export(spark, odd):
    rows = with_stored_position(spark.read.parquet(table_path(odd, "takedown_requests")))
    merged, path = merge_request_reexports(rows), fresh_dir(spark, "store")
    create_store(merged.where("request_id % 3 = 0").withColumn("urls_removed", merged["urls_pending"]), path)
    refresh_store(spark, path, merged)
    assert sorted(map(str, read_store(spark, path).collect())) == sorted(map(str, merged.collect()))


def test_empty_store_and_empty_export(spark):
    path, one = fresh_dir(spark, "store"), spark.createDataFrame([row(5)], RAW_REQUEST_SCHEMA)
    create_store(one, path)
    assert refresh_store(spark, path, one.limit(0)).count() == 0 and read_store(spark, path).count() == 1
