"""Reading and writing web archive files through the ``warc`` data source."""

from __future__ import annotations

import gzip
import zlib

import pytest
from noticeflow.sources.warc import read_warc, write_warc


def _rec(headers: list[tuple[str, str]], block: bytes) -> bytes:
    head = "WARC/1.0\r\n" + "".join(f"{n}: {v}\r\n" for n, v in headers)
    return head.encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _http(status_line: str, headers: list[tuple[str, str]], body: bytes) -> bytes:
    return (status_line + "\r\n" + "".join(f"{n}: {v}\r\n" for n, v in headers) + "\r\n").encode("latin-1") + body


# Archive bytes written out by hand (all hosts and bodies made up for the test).
TRICKY_BODY = b"<p>before</p>\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nafter"
RECORDS = [
    _rec([("WARC-Type", "warcinfo"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Date", "2024-05-01T10:00:00Z")],
         b"software: test\r\n"),
    _rec([("WARC-Type", "request"), ("WARC-Record-ID", "<urn:uuid:2>"), ("WARC-Date", "2024-05-01T10:00:01Z"),
          ("WARC-Target-URI", "https://n.example/1")],
         _http("GET /1 HTTP/1.1", [("User-Agent", "t")], b"")),
    _rec([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:3>"), ("WARC-Date", "2024-05-01T10:00:02Z"),
          ("WARC-Target-URI", "https://n.example/1")],
         _http("HTTP/1.1 200 OK", [("Content-Type", "text/html"), ("Set-Cookie", "a=1"), ("Set-Cookie", "b=2")],
               TRICKY_BODY)),
    _rec([("WARC-Type", "metadata"), ("WARC-Record-ID", "<urn:uuid:4>"), ("WARC-Date", "2024-05-01T10:00:03Z")],
         b"fetchTimeMs: 12\r\n"),
    _rec([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:5>"), ("WARC-Date", "2024-05-01T10:00:04Z"),
          ("WARC-Target-URI", "https://n.example/2")],
         _http("HTTP/1.1 200 OK", [("Content-Type", "text/plain"), ("Transfer-Encoding", "chunked")],
               b"4\r\nabcd\r\n0\r\n\r\n")),
    _rec([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:6>"), ("WARC-Date", "2024-05-01T10:00:05Z"),
          ("WARC-Target-URI", "https://n.example/3")],
         _http("HTTP/1.1 404 Not Found", [("Content-Type", "text/plain"), ("Content-Encoding", "gzip")],
               gzip.compress(b"gone"))),
    _rec([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:7>"), ("WARC-Date", "2024-05-01T10:00:06Z"),
          ("WARC-Target-URI", "https://n.example/4")],
         _http("HTTP/1.1 200 OK", [("Content-Type", "text/plain"), ("Content-Encoding", "gzip")], b"not gzip")),
]


def test_truncated_record_fails(spark, tmp_path):
    (tmp_path / "t.warc").write_bytes(b"".join(RECORDS) + RECORDS[2][:-40])
    with pytest.raises(Exception, match="declared|end early"):
        read_warc(spark, str(tmp_path)).count()


def test_missing_file_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_warc(spark, str(tmp_path / "none.warc.gz")).count()


SCHEMA = ("url string, record_type string, target_uri string, http_status int, http_reason string, "
          "http_protocol string, http_headers array<struct<name:string,value:string>>, payload binary")


def test_round_trip_shards(spark, tmp_path):
    rows = [(f"u{i}", "response", f"https://n.example/{i}", 200 + i % 3, None, "HTTP/1.1",
             [("Content-Type", "text/html"), ("X-Rep", "1"), ("X-Rep", "2")], f"body {i}\r\n\r\nWARC/1.0".encode())
            for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    out = str(tmp_path / "archive")
    write_warc(df, out)
    write_warc(df.limit(3), out)
    back = read_warc(spark, out)
    assert back.count() == 43
    files = {r.warc_file for r in back.select("warc_file").distinct().collect()}
    assert len(files) >= 2 and all(f.endswith(".warc.gz") for f in files)
    got = {(r.target_uri, r.http_status, bytes(r.payload)) for r in back.collect()}
    want = {(r[2], r[3], r[7]) for r in rows}
    assert got == want
    assert not any(p.name.startswith("_staging") for p in (tmp_path / "archive").iterdir())
    with pytest.raises(Exception):
        df.write.format("warc").mode("overwrite").save(out)


def test_one_gzip_member_per_record(spark, tmp_path):
    rows = [("u", "response", "https://n.example/x", 200, "OK", "HTTP/1.1", [], b"abc")] * 3
    out = str(tmp_path / "one")
    write_warc(spark.createDataFrame(rows, SCHEMA).coalesce(1), out)
    (shard,) = [p for p in (tmp_path / "one").iterdir() if p.name.endswith(".gz")]
    data, members = shard.read_bytes(), 0
    while data:
        assert data[:4] == b"\x1f\x8b\x08\x00"  # gzip header without optional fields
        d = zlib.decompressobj(-15)
        d.decompress(data[10:])
        assert d.eof
        members += 1
        data = d.unused_data[8:]
    assert members == 3
