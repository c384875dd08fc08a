"""Web archive (WARC) files as a Spark data source.

Reading: ``spark.read.format("warc").load(paths)`` gives one row per record
of every ``.warc`` or ``.warc.gz`` file under the paths, in file order.
Each file is one input partition and is streamed: records are framed by
their ``Content-Length``, never by searching for a delimiter, so a payload
that contains a line like ``WARC/1.0`` does not split.  Gzip archives are
read across members, so parallelism comes from having many files (gzip does
not split).  HTTP records (response, request, revisit) have their status or
request line and headers parsed out of the block.  A missing file or an
unreadable record fails the job.  Options: ``recordTypes`` (comma list; other
records are skipped before they reach Spark) and ``maxResponsesPerFile``
(stop reading a file after that many responses).

Writing: ``df.write.format("warc").mode("append").save(folder)`` writes each
task's rows as one shard, one gzip member per record by default.  Shards are
staged under the folder and only published when the write job commits, so a
failed or retried task leaves nothing visible; each run adds new shards and
never overwrites earlier ones.  With option ``fileColumn`` the rows of each
task are written to the file named in that column instead (gzip if the name
ends in ``.gz``, unless option ``compress`` says otherwise).  Content-Length is always the true length of the block.

Files are accessed through ``pyarrow.fs``, so local paths and any URI that
pyarrow understands (``hdfs://``, ``s3://``, ``gs://``) work alike.
"""

from __future__ import annotations

import datetime as dt
import gzip
import http
import io
import json
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from noticeflow.operators.rows import batch_rows

HEADER = pa.struct([("name", pa.string()), ("value", pa.string())])
RECORD_FIELDS = [
    ("warc_file", pa.string()),
    ("record_index", pa.int64()),
    ("record_type", pa.string()),
    ("record_id", pa.string()),
    ("warc_date", pa.timestamp("us")),
    ("target_uri", pa.string()),
    ("warc_headers", pa.list_(HEADER)),
    ("http_protocol", pa.string()),
    ("http_status", pa.int32()),
    ("http_reason", pa.string()),
    ("http_headers", pa.list_(HEADER)),
    ("payload", pa.binary()),
    ("path", pa.string()),
]
RECORD_SCHEMA_DDL = (
    "warc_file string, record_index bigint, record_type string, record_id string, "
    "warc_date timestamp_ntz, target_uri string, "
    "warc_headers array<struct<name:string,value:string>>, http_protocol string, http_status int, "
    "http_reason string, http_headers array<struct<name:string,value:string>>, payload binary, path string"
)
HTTP_TYPES = ("response", "request", "revisit")
ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
BATCH_RECORDS = 1024
BATCH_BYTES = 32 << 20


class WarcFormatError(ValueError):
    """A record that cannot be read."""


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The store that holds ``path``, and its name there.  Plain paths and ``file:`` URIs are local."""
    local = re.fullmatch(r"(?:file:(?://)?)?(/.*|[^:]*)", path, re.DOTALL)
    if local:
        return pafs.LocalFileSystem(), os.path.abspath(local[1])
    return pafs.FileSystem.from_uri(path)


def _qualify(path: str, where: str) -> str:
    if "://" not in path:
        return where
    scheme = path.split("://", 1)[0]
    return f"{scheme}://{where}" if not where.startswith(f"{scheme}://") else where


def list_archives(paths: Sequence[str]) -> list[str]:
    """Archive files under the given files or folders, sorted by path."""
    found = []
    for path in paths:
        fs, where = filesystem(path)
        info = fs.get_file_info(where)
        if info.type == pafs.FileType.NotFound:
            raise FileNotFoundError(path)
        if info.type == pafs.FileType.File:
            found.append(_qualify(path, where))
            continue
        for entry in fs.get_file_info(pafs.FileSelector(where, recursive=True)):
            rel = os.path.relpath(entry.path, where)
            hidden = any(part.startswith(("_", ".")) for part in rel.split(os.sep))
            if entry.type == pafs.FileType.File and not hidden and entry.path.endswith(ARCHIVE_SUFFIXES):
                found.append(_qualify(path, entry.path))
    return sorted(found)


# ---------------------------------------------------------------- parsing


def parse_header_lines(lines: list[bytes]) -> list[tuple[str, str]]:
    headers: list[tuple[str, str]] = []
    for raw in lines:
        text = raw.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in (" ", "\t") and headers:
            name, value = headers[-1]
            headers[-1] = (name, f"{value} {text.strip()}")
            continue
        name, sep, value = text.partition(":")
        if not sep:
            raise WarcFormatError(f"bad header line {text[:60]!r}")
        headers.append((name.strip(), value.strip()))
    return headers


def header(headers: Sequence[tuple[str, str]], name: str) -> str | None:
    wanted = name.lower()
    for n, v in headers:
        if n.lower() == wanted:
            return v
    return None


def iter_blocks(stream) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """(WARC headers, block) of each record of an uncompressed byte stream."""
    index = 0
    while True:
        line = stream.readline()
        while line in (b"\r\n", b"\n"):
            line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise WarcFormatError(f"record {index}: expected a WARC version line, got {line[:40]!r}")
        lines = []
        while True:
            h = stream.readline()
            if not h:
                raise WarcFormatError(f"record {index}: headers end early")
            if h in (b"\r\n", b"\n"):
                break
            lines.append(h)
        headers = parse_header_lines(lines)
        length_text = header(headers, "Content-Length")
        try:
            length = int(length_text)
        except (TypeError, ValueError):
            raise WarcFormatError(f"record {index}: bad Content-Length {length_text!r}") from None
        block = stream.read(length)
        if len(block) != length:
            raise WarcFormatError(f"record {index}: block of {len(block)} bytes, {length} declared")
        yield headers, block
        index += 1


def split_http(block: bytes, record_type: str):
    """(protocol, status, reason, headers, payload) of an HTTP record block."""
    end = block.find(b"\r\n\r\n")
    if end < 0:
        head, payload = block, b""
    else:
        head, payload = block[:end], block[end + 4 :]
    lines = head.decode("iso-8859-1").split("\r\n")
    first = lines[0].split(" ", 2)
    protocol = status = reason = None
    if record_type == "request":
        protocol = first[2] if len(first) > 2 else None
    else:
        protocol = first[0] if first else None
        if len(first) > 1 and first[1].isdigit():
            status = int(first[1])
        reason = first[2] if len(first) > 2 else None
    headers = []
    for line in lines[1:]:
        name, _, value = line.partition(":")
        headers.append((name.strip(), value.strip()))
    return protocol, status, reason, headers, payload


def parse_warc_date(value: str | None) -> dt.datetime | None:
    if not value:
        return None
    text = value.strip().rstrip("Z")
    for fmt in ("%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def open_archive(path: str):
    """A buffered, decompressed byte stream of one archive file."""
    fs, where = filesystem(path)
    raw = fs.open_input_stream(where, compression=None)
    buffered = io.BufferedReader(raw, buffer_size=1 << 20)
    if buffered.peek(2)[:2] == b"\x1f\x8b":
        return io.BufferedReader(gzip.GzipFile(fileobj=buffered), buffer_size=1 << 20)
    return buffered


def record_row(path: str, index: int, headers: list[tuple[str, str]], block: bytes) -> tuple:
    """A record's values in the order of ``RECORD_FIELDS``."""
    rtype = header(headers, "WARC-Type")
    protocol = status = reason = None
    http_headers = None
    payload = block
    if rtype in HTTP_TYPES and block:
        protocol, status, reason, http_headers, payload = split_http(block, rtype)
    return (
        os.path.basename(path.rstrip("/")),
        index,
        rtype,
        header(headers, "WARC-Record-ID"),
        parse_warc_date(header(headers, "WARC-Date")),
        header(headers, "WARC-Target-URI"),
        [{"name": n, "value": v} for n, v in headers],
        protocol,
        status,
        reason,
        None if http_headers is None else [{"name": n, "value": v} for n, v in http_headers],
        payload,
        path,
    )


def iter_records(path: str, record_types: set[str] | None = None, max_responses: int = 0):
    """Row tuples of one archive file, in file order."""
    responses = 0
    with open_archive(path) as stream:
        for index, (headers, block) in enumerate(iter_blocks(stream)):
            rtype = header(headers, "WARC-Type")
            if record_types is None or rtype in record_types:
                yield record_row(path, index, headers, block)
            if rtype == "response":
                responses += 1
                if max_responses > 0 and responses >= max_responses:
                    return


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrays = [pa.array(list(col), type=t) for col, (_, t) in zip(columns, RECORD_FIELDS)]
    return pa.RecordBatch.from_arrays(arrays, names=[n for n, _ in RECORD_FIELDS])


def record_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Row tuples as Arrow batches of bounded size."""
    rows, size = [], 0
    for row in records:
        rows.append(row)
        size += len(row[-2])
        if len(rows) >= BATCH_RECORDS or size >= BATCH_BYTES:
            yield _to_batch(rows)
            rows, size = [], 0
    if rows:
        yield _to_batch(rows)


@dataclass
class ArchivePartition(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        paths = json.loads(options.get("paths") or "[]") or [options.get("path")]
        if not all(paths):
            raise ValueError("warc: no path given")
        self.paths = paths
        types = options.get("recordTypes")
        self.record_types = {t.strip() for t in types.split(",")} if types else None
        self.max_responses = int(options.get("maxResponsesPerFile", "0"))

    def partitions(self):
        return [ArchivePartition(p) for p in list_archives(self.paths)]

    def read(self, partition):
        return record_batches(iter_records(partition.path, self.record_types, self.max_responses))


# ---------------------------------------------------------------- writing


def _http_head(row: dict, record_type: str) -> bytes:
    headers = row.get("http_headers") or []
    if record_type == "request":
        target = row.get("target_uri") or "/"
        path = "/" + target.split("://", 1)[-1].split("/", 1)[-1] if "://" in target else target
        first = f"{row.get('http_method') or 'GET'} {path} {row.get('http_protocol') or 'HTTP/1.1'}"
    else:
        status = row.get("http_status")
        reason = row.get("http_reason")
        if reason is None and status is not None:
            try:
                reason = http.HTTPStatus(status).phrase
            except ValueError:
                reason = ""
        first = f"{row.get('http_protocol') or 'HTTP/1.1'} {'' if status is None else status} {reason or ''}"
    lines = [first] + [f"{h['name']}: {h['value']}" for h in headers]
    text = "\r\n".join(lines) + "\r\n\r\n"
    try:
        return text.encode("iso-8859-1")
    except UnicodeEncodeError:
        return text.encode("utf-8")


def record_bytes(row: dict) -> bytes:
    """One serialised WARC record for a row of the writer's input."""
    rtype = row.get("record_type") or "response"
    payload = bytes(row.get("payload") or b"")
    has_http = rtype in HTTP_TYPES and (row.get("http_status") is not None or row.get("http_headers") is not None
                                        or rtype == "request")
    block = (_http_head(row, rtype) + payload) if has_http else payload
    given = row.get("warc_headers")
    if given:
        headers = [(h["name"], h["value"]) for h in given]
        if header(headers, "Content-Length") is None:
            headers.append(("Content-Length", ""))
        headers = [(n, str(len(block)) if n.lower() == "content-length" else v) for n, v in headers]
    else:
        when = row.get("warc_date") or dt.datetime.now(dt.timezone.utc)
        if isinstance(when, dt.datetime) and when.tzinfo:
            when = when.astimezone(dt.timezone.utc)
        headers = [
            ("WARC-Type", rtype),
            ("WARC-Record-ID", row.get("record_id") or f"<urn:uuid:{uuid.uuid4()}>"),
            ("WARC-Date", when.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if isinstance(when, dt.datetime) else str(when)),
        ]
        if row.get("target_uri"):
            headers.append(("WARC-Target-URI", row["target_uri"]))
        if has_http:
            headers.append(("Content-Type", f"application/http; msgtype={rtype}"))
        headers.append(("Content-Length", str(len(block))))
    head = "WARC/1.0\r\n" + "".join(f"{n}: {v}\r\n" for n, v in headers) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


@dataclass
class ShardsWritten(WriterCommitMessage):
    moves: list


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, overwrite: bool):
        if overwrite:
            raise ValueError("warc archives are append-only; use mode('append')")
        self.folder = (options.get("path") or "").rstrip("/")
        if not self.folder:
            raise ValueError("warc: no output folder given")
        given = options.get("compress")
        self.compress = None if given is None else given.lower() == "true"
        self.file_column = options.get("fileColumn")
        self.prefix = options.get("prefix", "part")
        self.job = uuid.uuid4().hex[:12]
        self.name = options.get("shardName")
        self.staging = f"{self.folder}/_staging-{self.job}"

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        fs, _ = filesystem(self.folder)
        streams: dict[str, tuple] = {}
        moves = []
        try:
            for data in (row for batch in iterator for row in batch_rows(batch)):
                if self.file_column:
                    final = str(data[self.file_column])
                    gz = final.endswith(".gz") if self.compress is None else self.compress
                else:
                    gz = self.compress is not False
                    final = f"{self.name or f'{self.prefix}-{self.job}'}-{part:05d}.warc" + (".gz" if gz else "")
                if final not in streams:
                    tmp = f"{self.staging}/{part:05d}-{attempt}-{len(streams):04d}-{os.path.basename(final)}"
                    _, tmp_where = filesystem(tmp)
                    fs.create_dir(os.path.dirname(tmp_where), recursive=True)
                    streams[final] = (fs.open_output_stream(tmp_where, compression=None), gz)
                    moves.append((tmp, f"{self.folder}/{final}"))
                out, gz = streams[final]
                rec = record_bytes(data)
                out.write(gzip.compress(rec, compresslevel=6) if gz else rec)
        finally:
            for out, _ in streams.values():
                out.close()
        return ShardsWritten(moves)

    def commit(self, messages):
        fs, _ = filesystem(self.folder)
        fs.create_dir(filesystem(self.folder)[1], recursive=True)
        for msg in messages:
            if msg is None:
                continue
            for tmp, final in msg.moves:
                _, final_where = filesystem(final)
                if fs.get_file_info(final_where).type != pafs.FileType.NotFound:
                    if self.name:  # an earlier attempt published this shard, whole
                        continue
                    raise FileExistsError(final)
                fs.move(filesystem(tmp)[1], final_where)
        self._drop_staging(fs)

    def abort(self, messages):
        fs, _ = filesystem(self.folder)
        self._drop_staging(fs)

    def _drop_staging(self, fs):
        _, where = filesystem(self.staging)
        if fs.get_file_info(where).type != pafs.FileType.NotFound:
            fs.delete_dir(where)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return RECORD_SCHEMA_DDL

    def reader(self, schema):
        return WarcReader(self.options)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options, overwrite)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format available in this session.

    Registration is per session (streaming batches run in a cloned session),
    so it is repeated on every call; it only records the class.
    """
    from noticeflow.shipping import ship_package

    ship_package(spark)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    paths: str | Sequence[str],
    record_types: Sequence[str] | None = None,
    max_responses_per_file: int = 0,
) -> DataFrame:
    """Records of every archive under ``paths``, in (file, index) order per file.

    ``warc_file`` is a file's name, and ``path`` where it lies, as two folders may have files of the same name.
    """
    register(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.format("warc").option("paths", json.dumps(paths))
    if record_types:
        reader = reader.option("recordTypes", ",".join(record_types))
    if max_responses_per_file > 0:
        reader = reader.option("maxResponsesPerFile", str(max_responses_per_file))
    return reader.load()


def write_warc(df: DataFrame, folder: str, compress: bool | None = None, file_column: str | None = None,
               prefix: str = "part", shard_name: str | None = None) -> None:
    """Append ``df``'s rows to ``folder`` as archive shards (see module doc).

    With ``shard_name``, shards are named by it and their partition alone, and
    those that exist are left as they are.  A write that was cut short can then be repeated
    without a second copy of anything, as long as each partition holds the same rows again.

    ``compress`` defaults to gzip for shards, and to the file name's suffix
    with ``file_column``.
    """
    register(df.sparkSession)
    writer = df.write.format("warc").mode("append").option("prefix", prefix)
    if compress is not None:
        writer = writer.option("compress", str(compress).lower())
    if file_column:
        writer = writer.option("fileColumn", file_column)
    if shard_name:
        writer = writer.option("shardName", shard_name)
    writer.save(folder)
