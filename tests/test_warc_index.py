"""Records found through the index are the ones that a full read gives, byte for byte."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import random

import pytest

from noticeflow.session import fresh_dir
from noticeflow.sources import warc_index
from noticeflow.sources.warc import WarcFormatError, read_warc, record_bytes

# Payloads made up for the test: text like a record's first line, an archive inside an archive, and one larger than what is read at once.
NESTED = gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
PAYLOADS = [b"", b"WARC/1.0\r\n\r\n", NESTED, NESTED * 500, random.Random(1).randbytes(3_000_000), b"a" * 5_000_000, b"\r\n\r\n"]


def _rows():
    for k, payload in enumerate(PAYLOADS):
        same = {"warc_date": dt.datetime(2024, 1, 1, 0, 0, k, 5), "record_id": f"<urn:{k}>", "payload": payload}
        yield same | {"record_type": "response", "target_uri": f"http://a/{k % 5}", "http_status": 200 + k}
        yield same | {"record_type": "metadata"}


@pytest.fixture
def archives(tmp_path):
    members = [gzip.compress(record_bytes(row)) for row in _rows()]
    for folder in ("x", "y"):  # Two files of one name.
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "in" / "empty.warc.gz").write_bytes(b"")
    return str(tmp_path / "in")


def test_each_member_is_its_record(spark, archives):
    index = warc_index.index_archives(spark, archives, fresh_dir(spark, "index"))
    rows = index.orderBy("path", "record_index").collect()
    expected = [record_bytes(row) for row in _rows()]
    assert len(rows) == 2 * len(expected)
    end = {}
    for row in rows:
        with open(row.path, "rb") as file:
            file.seek(row.offset)
            found = gzip.decompress(file.read(row.length))
        assert hashlib.sha256(found).digest() == hashlib.sha256(expected[row.record_index]).digest()
        assert row.offset == end.get(row.path, 0)
        end[row.path] = row.offset + row.length
    assert [r.status for r in rows if r.record_type == "response"] == 2 * [200 + k for k in range(len(PAYLOADS))]


def test_reading_by_index_equals_a_full_read(spark, archives, monkeypatch):
    monkeypatch.setattr(warc_index, "SPAN_BYTES", 1 << 20)
    index = warc_index.index_archives(spark, archives, fresh_dir(spark, "index"))
    assert sorted(warc_index.read_indexed(index).collect(), key=str) == sorted(read_warc(spark, archives).collect(), key=str)
    urls = spark.createDataFrame([("http://a/1",), ("http://a/4",), ("http://a/none",)], "url string")
    pages = warc_index.archived_pages(index, urls).collect()
    assert sorted((r.target_uri, r.http_status) for r in pages) == sorted(2 * [("http://a/1", 201), ("http://a/4", 204), ("http://a/1", 206)])


@pytest.mark.parametrize("damage", [lambda data: data[:-5], lambda data: data + b"x", lambda data: gzip.compress(gzip.decompress(data)), gzip.decompress])
def test_other_files_are_refused(tmp_path, damage):
    path = tmp_path / "a.warc.gz"
    path.write_bytes(damage(gzip.compress(record_bytes({"payload": b"a"})) + gzip.compress(record_bytes({"payload": b"b"}))))
    with pytest.raises(WarcFormatError):
        list(warc_index.index_rows(str(path)))
