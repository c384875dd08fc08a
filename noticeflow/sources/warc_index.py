"""An index of where each record starts in gzip web archives.

A gzip archive can only be read from its start, by one task.  With one gzip member per record, as this package writes them, an index
of the members lets a job read single pages alone, or one large archive with many tasks::

    index = index_archives(spark, "/archives", "/archives-index")
    pages = read_indexed(index.join(wanted_urls, "url", "left_semi"))
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.shipping import ship_package
from noticeflow.sources.warc import (
    RECORD_SCHEMA_DDL,
    WarcFormatError,
    filesystem,
    iter_blocks,
    list_archives,
    parse_header_lines,
    record_batches,
    record_row,
)

INDEX_FIELDS = [
    ("path", pa.string()), ("warc_file", pa.string()), ("record_index", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
    ("warc_date", pa.timestamp("us")), ("status", pa.int32()), ("offset", pa.int64()), ("length", pa.int64()),
]
INDEX_SCHEMA_DDL = (
    "path string, warc_file string, record_index bigint, record_type string, url string, warc_date timestamp_ntz, status int, offset bigint, length bigint"
)
READ_BYTES = 16 << 10
INDEX_BATCH = 10_000
# A record's HTTP status stands in the first bytes of its block.
BLOCK_START = 1 << 10
# How much of an archive one task reads at least.
SPAN_BYTES = 64 << 20
END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


def gzip_members(stream) -> Iterator[tuple[int, int, int, int, bytes]]:
    """``(offset, length, size unzipped, length of the headers, headers and start of the block)`` of each member.

    Members are told apart by unzipping them, never by searching for their first bytes, which a payload may hold as well.  Memory
    doesn't grow with a record's size.
    """
    data, offset = stream.read(READ_BYTES), 0
    while data:
        unzip, head, size, length, end = zlib.decompressobj(31), bytearray(), 0, 0, None
        while not unzip.eof:
            data = data or stream.read(READ_BYTES)
            if not data:
                raise WarcFormatError(f"the member at byte {offset} ends early")
            try:
                out = unzip.decompress(data, 16 * READ_BYTES)
            except zlib.error as err:
                raise WarcFormatError(f"no gzip member at byte {offset}: {err}") from None
            rest = unzip.unused_data if unzip.eof else unzip.unconsumed_tail
            length += len(data) - len(rest)
            size += len(out)
            data = rest
            if end is None or len(head) < end + BLOCK_START:
                head += out
                end = end or next((m.end() for m in END_OF_HEADERS.finditer(head)), None)
        yield offset, length, size, end or 0, bytes(head[: (end or 0) + BLOCK_START])
        offset += length
        data = data or stream.read(READ_BYTES)


def index_rows(path: str) -> Iterator[tuple]:
    """A row for each record of one gzip archive, in the order of ``INDEX_FIELDS``."""
    fs, where = filesystem(path)
    with fs.open_input_stream(where, compression=None, buffer_size=1 << 20) as stream:
        for index, (offset, length, size, end, head) in enumerate(gzip_members(stream)):
            if not head.startswith(b"WARC/"):
                raise WarcFormatError(f"{path}: no record at byte {offset}")
            headers = parse_header_lines(head[:end].rstrip(b"\r\n").split(b"\n")[1:])
            name, _, kind, _, date, url, _, _, status, *_ = record_row(path, index, headers, head[end:])
            declared = next((v for n, v in headers if n.lower() == "content-length"), "")
            if not declared.isdecimal() or not 0 <= size - end - int(declared) <= 4:
                raise WarcFormatError(f"{path}: the gzip member at byte {offset} isn't exactly one record")
            yield path, name, index, kind, url, date and date.replace(microsecond=0), status, offset, length


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(INDEX_FIELDS)
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows: list[tuple] = []
            for row in index_rows(path):
                rows.append(row)
                if len(rows) == INDEX_BATCH:
                    yield _rows_to_batch(rows, schema)
                    rows = []
            if rows:
                yield _rows_to_batch(rows, schema)


def _rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def index_archives(spark: SparkSession, paths: str | Sequence[str], index_dir: str) -> DataFrame:
    """Write an index of all records of the gzip archives under ``paths`` to the new folder ``index_dir``, and return it.

    ``offset`` is the byte, from 0, at which a record's gzip member starts in its file, and ``length`` the member's size in bytes; ``warc_date`` is cut to
    whole seconds.  Each file is read once, by one task.  A file that isn't gzip with one record to a member fails the job.
    """
    ship_package(spark)
    files = list_archives([paths] if isinstance(paths, str) else paths)
    listed = spark.createDataFrame([(f,) for f in files], "path string").repartition(max(1, min(len(files), 10_000)))
    listed.mapInArrow(_index_batches, INDEX_SCHEMA_DDL).write.parquet(index_dir)
    return spark.read.schema(INDEX_SCHEMA_DDL).parquet(index_dir)


def _indexed_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    opened, source = None, None
    try:
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != opened:
                    if source:
                        source.close()
                    fs, where = filesystem(row["path"])
                    opened, source = row["path"], fs.open_input_file(where)
                source.seek(row["offset"])
                record = io.BytesIO(gzip.decompress(source.read(row["length"])))
                for headers, block in iter_blocks(record):
                    yield record_row(row["path"], row["record_index"], headers, block)
    finally:
        if source:
            source.close()


def read_indexed(index: DataFrame) -> DataFrame:
    """The records that rows of an index point to, with the columns of the ``warc`` format.  No other bytes are read.

    Rows are dealt to tasks by file and stretch of the file, so that a large archive is read by many tasks, each from front to back.
    """
    ship_package(index.sparkSession)
    spans = index.select("path", "record_index", "offset", "length", F.floor(F.col("offset") / SPAN_BYTES).alias("span"))
    dealt = spans.repartition("path", "span").sortWithinPartitions("path", "offset")
    return dealt.mapInArrow(lambda batches: record_batches(_indexed_records(batches)), RECORD_SCHEMA_DDL)


def archived_pages(index: DataFrame, urls: DataFrame) -> DataFrame:
    """All archived responses of the given addresses (column ``url``), read through the index."""
    return read_indexed(index.where("record_type = 'response'").join(urls, "url", "left_semi"))
