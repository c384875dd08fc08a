"""Structured Streaming versions of the incremental jobs.

Every job takes streaming DataFrames (from any source: a folder that export
files land in, a message bus ...), a checkpoint folder and an output folder,
and returns the started :class:`~pyspark.sql.streaming.StreamingQuery`.
Progress lives in the checkpoint, results in exactly-once tables
(:mod:`noticeflow.streaming.sinks`), so a stopped job restarted with the same
folders neither loses nor double-counts rows.  ``available_now=True`` runs
until the input present at start is processed, then stops.

No job uses a watermark except the one that asks for it: request dates may
lie years before their neighbours, so "late" rows must still count.  The
state that implies grows with distinct keys, not rows (months; reporter and
request pairs; request ids); for large inputs configure the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from noticeflow.functions.categories import categorize
from noticeflow.functions.dates import parse_strict_ts, request_month
from noticeflow.operators.aggregates import share_of_group, top_n
from noticeflow.operators.fetch import FETCH_SCHEMA, RetryPolicy, Transport
from noticeflow.plans.archive import decode_archive_responses
from noticeflow.plans.crawl import RESULT_COLUMNS, resumable_crawl
from noticeflow.plans.frontier import fetchable_urls
from noticeflow.plans.integrity import TYPED_REQUEST_COLUMNS, split_requests, split_schema
from noticeflow.shipping import ship_package
from noticeflow.sources.ledger import Ledger
from noticeflow.sources.warc import filesystem, read_warc
from noticeflow.streaming.sinks import BatchAppendTable, VersionedTable

MONTH_COUNTS = StructType([StructField("month", TimestampNTZType()), StructField("request_count", LongType())])
CELL_COUNTS = StructType(
    [
        StructField("month", TimestampNTZType()),
        StructField("category", StringType()),
        StructField("request_count", LongType()),
    ]
)
REPORTER_COUNTS = StructType([StructField("reporter_name", StringType()), StructField("request_count", LongType())])


def _start(df: DataFrame, fn, checkpoint: str, mode: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------ monthly volume


def start_monthly_volume(
    requests: DataFrame, checkpoint: str, out: str, available_now: bool = False, name: str | None = None
) -> StreamingQuery:
    """Rows per month, kept current as request rows arrive (late ones count).

    A streaming aggregation on the month (state: one count per month) in
    complete mode; each batch rewrites a new version of the small result.
    """
    table = VersionedTable(out, MONTH_COUNTS)
    counts = requests.select(request_month("request_date").alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("request_count")
    )
    return _start(counts, lambda df, bid: table.write(df, bid), checkpoint, "complete", available_now,
                  name)


def monthly_volume_result(spark: SparkSession, out: str) -> DataFrame:
    return VersionedTable(out, MONTH_COUNTS).read(spark).orderBy(F.asc_nulls_first("month"))


# ------------------------------------------------------------ top reporters


def start_top_reporters(
    requests: DataFrame, checkpoint: str, out: str, n: int = 25, available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Top ``n`` reporters by distinct requests as rows stream in.

    Streaming deduplication on (reporter, request id) makes a re-exported id
    count once, however far apart its copies arrive; the count per reporter
    is a streaming aggregation, and each batch writes the current top ``n``.
    """
    table = VersionedTable(out, REPORTER_COUNTS)
    marked = requests.select(
        "reporter_name", F.coalesce(F.col("request_id").cast("string"), F.lit("\u0000null")).alias("_id")
    )
    counts = marked.dropDuplicates(["reporter_name", "_id"]).groupBy("reporter_name").agg(
        F.count(F.lit(1)).alias("request_count")
    )

    def write(df: DataFrame, bid: int) -> None:
        table.write(top_n(df, "request_count", ["reporter_name"], n), bid)

    return _start(counts, write, checkpoint, "complete", available_now, name)


def top_reporters_result(spark: SparkSession, out: str) -> DataFrame:
    return VersionedTable(out, REPORTER_COUNTS).read(spark).orderBy(
        F.desc("request_count"), F.asc_nulls_first("reporter_name")
    )


# ------------------------------------------------------------ platform share


def start_platform_share(
    requests: DataFrame, domains: DataFrame, checkpoint: str, out: str, available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Monthly category shares over two streams that may arrive in any order.

    Both streams meet in one streaming aggregation on the request id, whose state is the months and the categories seen for
    each request.  So repeated rows change nothing, and it doesn't matter which side arrives last.  It runs in complete mode: each
    batch counts the (month, category) cells of all requests and writes them as a new version of the small result, from which
    shares are computed on read.
    """
    table = VersionedTable(out, CELL_COUNTS)
    # In a struct, as a set would leave out a null month.
    r = requests.select(F.col("request_id").cast("long").alias("request_id"), F.struct(request_month("request_date").alias("month")).alias("month"))
    d = domains.select(F.col("request_id").cast("long").alias("request_id"), categorize("domain").alias("category"))
    seen = (
        r.unionByName(d, allowMissingColumns=True)
        .where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.collect_set("month").alias("months"), F.collect_set("category").alias("categories"))
    )

    def write(df: DataFrame, bid: int) -> None:
        cells = df.select(F.explode("months").alias("m"), "categories").select("m.month", F.explode("categories").alias("category"))
        table.write(cells.groupBy("month", "category").agg(F.count(F.lit(1)).alias("request_count")), bid)

    return _start(seen, write, checkpoint, "complete", available_now, name)


def platform_share_result(spark: SparkSession, out: str) -> DataFrame:
    cells = VersionedTable(out, CELL_COUNTS).read(spark)
    return cells.withColumn("proportion", share_of_group("request_count", ["month"])).orderBy(
        F.asc_nulls_first("month"), F.asc("category")
    )


# ------------------------------------------------------------ typed ingest


def start_ingest_requests(
    requests: DataFrame, checkpoint: str, out: str, available_now: bool = False, name: str | None = None
) -> StreamingQuery:
    """Append valid rows to ``out/typed`` and invalid ones to ``out/quarantine``.

    Each batch writes its split under its batch id, so a replayed batch
    replaces its own output: every input row lands exactly once.
    """

    def write(df: DataFrame, bid: int) -> None:
        split_requests(df.sparkSession, df, f"{out}/split/batch={bid}", overwrite=True)

    return _start(requests, write, checkpoint, "append", available_now, name)


def ingested_requests(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows) written so far."""
    path = f"{out}/split"
    fs, where = filesystem(path)
    schema = StructType(split_schema().fields + [StructField("batch", LongType())])
    if fs.get_file_info(where).type == pafs.FileType.NotFound:
        written = spark.createDataFrame([], schema)
    else:
        written = spark.read.schema(schema).parquet(path)
    typed = written.where(F.col("status") == "valid").select(*TYPED_REQUEST_COLUMNS)
    quarantined = written.where(F.col("status") == "quarantined").drop("status", "batch", "request_ts")
    return typed, quarantined


# ------------------------------------------------------------ crawl frontier


def start_crawl_frontier(
    urls: DataFrame,
    ledger: Ledger,
    transport: Transport,
    work_dir: str,
    archive_dir: str,
    checkpoint: str,
    policy: RetryPolicy = RetryPolicy(),
    url_col: str = "url",
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Crawl newly arriving URLs, each at most once, resuming from the ledger.

    Each micro-batch is one resumable crawl run (its folder named by batch
    id, so a replayed batch resumes its own run) over the batch's fetchable
    URLs minus those handled by earlier batches.  Recorded responses that are to answer
    all batches are best stored by URL first (:func:`~noticeflow.operators.fetch.stored_by_url`).
    """
    handled = BatchAppendTable(f"{work_dir}/handled", StructType([StructField("url", StringType())]))

    def write(df: DataFrame, bid: int) -> None:
        spark = df.sparkSession
        fresh = fetchable_urls(df, url_col).distinct().join(handled.read(spark, before=bid), "url", "left_anti")
        run = resumable_crawl(spark, fresh, ledger, transport, f"{work_dir}/runs/batch={bid}", archive_dir,
                              policy=policy)
        handled.write(run.results().select("url"), bid)

    return _start(urls.select(F.col(url_col)), write, checkpoint, "append", available_now, name)


def crawl_frontier_result(spark: SparkSession, work_dir: str) -> DataFrame:
    runs = f"{work_dir}/runs"
    fs, where = filesystem(runs)
    if fs.get_file_info(where).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], StructType([f for f in FETCH_SCHEMA.fields if f.name in RESULT_COLUMNS]))
    results = spark.read.option("recursiveFileLookup", "true").schema(FETCH_SCHEMA).parquet(f"{runs}/*/results")
    return results.select(*RESULT_COLUMNS)


# ------------------------------------------------------------ archive decode


def start_archive_decode(
    archive_dir: str, checkpoint: str, out: str, max_files_per_trigger: int = 1000, available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Decode the response records of archive files as they land, each once.

    File discovery uses Spark's file stream source on path metadata only
    (file contents are not loaded by it); each batch reads its new files with
    the ``warc`` data source and appends the decoded responses under its
    batch id.  A batch takes at most ``max_files_per_trigger`` files (0: no
    limit), which bounds the list of paths a batch hands to the reader when
    a large backlog of archives is waiting.
    """
    spark = SparkSession.getActiveSession()
    ship_package(spark)
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).option("pathGlobFilter", "*.warc*").option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger > 0:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    paths = reader.load(archive_dir).select("path")
    table = BatchAppendTable(out, _decoded_schema())

    def write(df: DataFrame, bid: int) -> None:
        files = [r.path for r in df.collect()]
        if not files:
            return
        decoded = decode_archive_responses(read_warc(df.sparkSession, files, record_types=["response"]))
        table.write(decoded, bid)

    return _start(paths, write, checkpoint, "append", available_now, name)


def start_record_decode(
    records: DataFrame, checkpoint: str, out: str, available_now: bool = False, name: str | None = None
) -> StreamingQuery:
    """Decode the response records of a stream of archive records, each once."""
    ship_package(records.sparkSession)
    table = BatchAppendTable(out, _decoded_schema())
    return _start(records, lambda df, bid: table.write(decode_archive_responses(df), bid), checkpoint, "append", available_now, name)


def _decoded_schema() -> StructType:
    return StructType(
        [
            StructField("warc_file", StringType()),
            StructField("record_index", LongType()),
            StructField("url", StringType()),
            StructField("status", IntegerType()),
            StructField("content_type", StringType()),
            StructField("length", LongType()),
            StructField("kind", StringType()),
            StructField("body", BinaryType()),
            StructField("encoding", StringType()),
            StructField("text", StringType()),
            StructField("error", StringType()),
        ]
    )


def archive_decode_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchAppendTable(out, _decoded_schema()).read(spark)


# ------------------------------------------------------------ watermarked volume


def start_monthly_volume_watermarked(
    requests: DataFrame, checkpoint: str, out: str, allowed_lateness: str = "30 days",
    available_now: bool = False, name: str | None = None,
) -> StreamingQuery:
    """Monthly counts that close after a lateness allowance; later rows drop.

    Event time is the first instant after a request's month, in UTC.  A
    month's count is emitted once the watermark, ``allowed_lateness`` behind the
    latest event time seen, passes it: a month thus stays open until requests of a later month
    arrive that end more than the allowance after it.  Rows arriving for a
    closed month are dropped.  Rows without a valid date have no event time and are
    not counted.
    """
    following = F.add_months(request_month("request_date").cast("date"), 1)
    month_end = F.make_timestamp_ltz(F.year(following), F.month(following), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    months = (
        requests.select(month_end.alias("month_end"))
        .where(F.col("month_end").isNotNull())
        .withWatermark("month_end", allowed_lateness)
        .groupBy("month_end")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    table = VersionedTable(out, MONTH_COUNTS)

    def write(df: DataFrame, bid: int) -> None:
        last_day = F.date_from_unix_date((F.floor(F.unix_seconds(F.col("month_end")) / 86400) - 1).cast("int"))
        month = F.trunc(last_day, "month").cast("timestamp_ntz")
        counts = df.groupBy(month.alias("month")).agg(F.sum("request_count").alias("request_count"))
        table.merge_counts(counts, bid, ["month"], ["request_count"])

    return _start(months, write, checkpoint, "append", available_now, name)
