"""Resumable crawl of notice URLs into web archives.

A run takes a URL column, a resume ledger and a transport.  Its frontier is
the distinct fetchable URLs not yet in the ledger.  It is written once, at the run's
first start, in chunks by a hash of the URL, together with what the transport has to know of each URL.  Each chunk then goes through four steps,
and a marker after the first and the last says that they are done:

1. fetch its URLs and write the outcomes, bodies included, as Parquet -- the
   only action that touches the web;
2. write the archived responses as gzip WARC shards, whose names and contents follow
   from the run, the chunk and the URLs alone;
3. append the archived URLs to the ledger;
4. write the chunk's commit marker.

A run that stops anywhere is resumed by calling it again with the same
``run_dir``.  Outcomes that were written whole are used as they are, shards that were published
are kept, and ledger lines may repeat, which changes nothing as the ledger is read as a set.
So no URL is archived twice and none is lost.  URLs that are new by the time
of the resumption wait for the next run, and so do failed ones, which are neither archived nor
in the ledger.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from noticeflow.operators.fetch import FETCH_SCHEMA, ReplayTransport, RetryPolicy, Transport, attempt_log, fetch, stored_by_url
from noticeflow.plans.frontier import CLEAN_LEDGER_SQL, LATEST_CAPTURE_PER_URL_SQL, fetchable_urls, frontier_stats, latest_capture_per_url, marked_urls, pending_urls
from noticeflow.session import fresh_dir, written
from noticeflow.shipping import ship_package
from noticeflow.sources.ledger import Ledger, clean_ledger
from noticeflow.sources.tables import LEDGER, REQUESTS, RESPONSES, WARC_RECORDS, read_table
from noticeflow.sources.warc import filesystem, read_warc, write_warc

CRAWL_REPORT = (
    "urls_read", "invalid", "completed", "queued", "distinct_queued", "archived", "failed",
    "initially_completed", "newly_completed", "total_completed",
)
# Answers that may be gone at the next try: too many requests, and a server or gateway in trouble.
TEMPORARY_ERRORS = (429, 500, 502, 503, 504)

# A large crawl has larger tasks, not ever more of them, as each takes time of its own.  So it is with chunks if answers come
# from a table.  Over the network a chunk stays small, as hours of fetching could be lost with a large one.
MOST_CHUNKS = 10
MOST_URLS_PER_TASK = 20_000

RESULT_COLUMNS = ("url", "outcome", "attempts", "status", "wait_seconds")


def _exists(path: str) -> bool:
    fs, where = filesystem(path)
    return fs.get_file_info(where).type != pafs.FileType.NotFound


def _write_text(path: str, text: str) -> None:
    """Write a small file that is either there as a whole or not at all."""
    fs, where = filesystem(path)
    parent, name = where.rsplit("/", 1)
    fs.create_dir(parent, recursive=True)
    unfinished = f"{parent}/.{name}.unfinished"
    with fs.open_output_stream(unfinished, compression=None) as out:
        out.write(text.encode("utf-8"))
    fs.move(unfinished, where)


def _read_text(path: str) -> str:
    fs, where = filesystem(path)
    with fs.open_input_stream(where, compression=None) as src:
        return src.read().decode("utf-8")


def archive_rows(results: DataFrame) -> DataFrame:
    """Archived outcomes in the column layout of the WARC writer."""
    return results.where(F.col("outcome") == "archived").select(
        F.lit("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.col("status").alias("http_status"),
        F.col("reason").alias("http_reason"),
        F.col("protocol").alias("http_protocol"),
        F.col("headers").alias("http_headers"),
        "payload",
        F.col("fetched_at").alias("warc_date"),
    )


@dataclass
class CrawlRun:
    spark: SparkSession
    run_dir: str
    archive_dir: str
    ledger: Ledger
    chunks: int
    committed_now: int
    finished: bool

    def results(self) -> DataFrame:
        """Outcome of every URL handled by this run (all starts), one row each."""
        path = f"{self.run_dir}/results"
        schema = StructType(FETCH_SCHEMA.fields + [StructField("chunk", IntegerType())])
        if not _exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def start_stats(self) -> DataFrame:
        """Frontier counts (read, invalid, completed, queued) at the run's first start."""
        return self.spark.read.parquet(f"{self.run_dir}/start_stats")

    def report(self) -> DataFrame:
        """URLs read, skipped, queued, archived and failed, as one row."""
        outcomes = self.results().agg(
            F.count_if(F.col("outcome") == "archived").alias("archived"),
            F.count_if(F.col("outcome") == "failed").alias("failed"),
        )
        parts = self.start_stats().select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("what"), F.col(c).alias("n")) for c in
                               ("urls_read", "invalid", "completed", "queued")]))
        ).unionByName(
            outcomes.select(F.inline(F.array(*[F.struct(F.lit(c).alias("what"), F.col(c).alias("n")) for c in
                                               ("archived", "failed")])))
        )
        names = ("urls_read", "invalid", "completed", "queued", "archived", "failed")
        return parts.agg(*[F.sum(F.when(F.col("what") == c, F.col("n"))).alias(c) for c in names]).select(
            "urls_read",
            (F.col("invalid") + F.col("completed")).alias("skipped"),
            "invalid",
            "completed",
            "queued",
            "archived",
            "failed",
        )


def resumable_crawl(
    spark: SparkSession,
    urls: DataFrame,
    ledger: Ledger,
    transport: Transport,
    run_dir: str,
    archive_dir: str,
    policy: RetryPolicy = RetryPolicy(),
    chunk_urls: int = 100_000,
    urls_per_task: int = 1_000,
    chunks: int | None = None,
    stop_after_chunks: int | None = None,
    dedupe: bool = True,
    url_col: str = "url",
) -> CrawlRun:
    """Fetch the pending URLs of ``urls`` chunk by chunk (see the module doc).

    ``chunks`` fixes the number of chunks; otherwise a chunk holds about
    ``chunk_urls`` URLs, or four tasks' worth per core if that is more, and a replayed crawl has at most ``MOST_CHUNKS``.  Each chunk is
    fetched by about one task per ``urls_per_task`` URLs, up to four per core; beyond that, tasks take up to
    ``MOST_URLS_PER_TASK`` URLs before there are more of them.  With
    ``stop_after_chunks`` the run returns after committing that many chunks
    in this call, as if interrupted.  ``dedupe=False`` fetches a URL once per
    occurrence in ``urls``.
    """
    ship_package(spark)
    plan = f"{run_dir}/_plan"
    if not _exists(plan):
        completed = ledger.completed(spark)
        source = urls.select(F.col(url_col).alias("url"))
        # Written first, as URLs can only be dealt to chunks once they are counted, and neither should go through input and ledger again.
        marked = written(spark, marked_urls(source, completed, "url"), "crawl-urls")
        frontier_stats(marked).write.mode("overwrite").parquet(f"{run_dir}/start_stats")
        counted = spark.read.parquet(f"{run_dir}/start_stats").first()
        size = counted.distinct_queued if dedupe else counted.queued
        pending = fetchable_urls(marked.where(F.col("_done").isNull()), "url") if dedupe else pending_urls(source, completed, "url")
        full = 4 * spark.sparkContext.defaultParallelism
        per_chunk = max(chunk_urls, urls_per_task * full, 0 if transport.worker().sleeps else math.ceil(size / MOST_CHUNKS), 1)
        n = chunks or max(1, math.ceil(size / per_chunk))
        each = math.ceil(size / n)
        tasks = max(1, min(math.ceil(each / max(1, urls_per_task)), max(full, math.ceil(each / MOST_URLS_PER_TASK))))
        chunked = transport.attach(pending).withColumn("chunk", F.pmod(F.xxhash64("url"), F.lit(n)).cast("int"))
        # A chunk's URLs are written by several tasks, so that none holds a whole chunk.
        part = F.pmod(F.hash("url"), F.lit(math.ceil(each / MOST_URLS_PER_TASK) or 1))
        chunked.repartition("chunk", part).write.mode("overwrite").partitionBy("chunk").parquet(f"{run_dir}/frontier")
        _write_text(plan, f"{n} {tasks}")
    n, tasks = map(int, _read_text(plan).split())

    run_id = run_dir.rstrip("/").rsplit("/", 1)[-1][-12:]
    committed_now = 0
    for i in range(n):
        committed, fetched = (f"{run_dir}/{step}/chunk={i}" for step in ("_committed", "_fetched"))
        if _exists(committed):
            continue
        if stop_after_chunks is not None and committed_now >= stop_after_chunks:
            return CrawlRun(spark, run_dir, archive_dir, ledger, n, committed_now, False)
        out = f"{run_dir}/results/chunk={i}"
        if not _exists(fetched):
            part = f"{run_dir}/frontier/chunk={i}"
            frontier = spark.read.parquet(part) if _exists(part) else spark.createDataFrame([], "url string")
            fetch(frontier, transport, policy, tasks).write.mode("overwrite").parquet(out)
            _write_text(fetched, "")
        done = spark.read.schema(FETCH_SCHEMA).parquet(out)
        # The hash of its URL alone decides on a response's shard.
        write_warc(archive_rows(done).repartition(tasks, "target_uri"), archive_dir, shard_name=f"crawl-{run_id}-c{i:05d}")
        ledger.append(done.where(F.col("outcome") == "archived").select("url"))
        _write_text(committed, "")
        committed_now += 1
    return CrawlRun(spark, run_dir, archive_dir, ledger, n, committed_now, True)


def fetch_stats(results: DataFrame) -> DataFrame:
    """URLs and attempts per (outcome, status)."""
    return results.groupBy("outcome", "status").agg(
        F.count(F.lit(1)).alias("urls"), F.sum(F.col("attempts").cast("bigint")).alias("attempts")
    )


def ledger_progress(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct ledger entries before and after a run, and the growth."""
    sizes = before.agg(F.count(F.lit(1)).alias("n")).select(F.lit("before").alias("what"), "n").unionByName(
        after.agg(F.count(F.lit(1)).alias("n")).select(F.lit("after").alias("what"), "n")
    )
    both = sizes.agg(
        F.sum(F.when(F.col("what") == "before", F.col("n"))).alias("before"),
        F.sum(F.when(F.col("what") == "after", F.col("n"))).alias("after"),
    )
    return both.select("before", "after", (F.col("after") - F.col("before")).alias("added"))


def crawl_until_settled(
    spark: SparkSession,
    urls: DataFrame,
    ledger: Ledger,
    responses: DataFrame,
    work_dir: str,
    archive_dir: str,
    max_rounds: int = 10,
    policy: RetryPolicy = RetryPolicy(),
    chunk_urls: int = 100_000,
) -> DataFrame:
    """Repeat replayed runs, each resuming from the ledger, until one archives nothing.

    Failures count across runs.  One row per URL of the first run's frontier:
    outcome, the run that archived it (null if none) and its attempts over all
    runs.  The loop runs on the driver but each round is a distributed run,
    and at most ``max_rounds`` of them.
    """
    rounds: DataFrame | None = None
    responses = stored_by_url(spark, responses)
    for r in range(1, max_rounds + 1):
        history = None
        if rounds is not None:
            history = rounds.groupBy("url").agg(F.sum("attempts").alias("prior_attempts"))
        run = resumable_crawl(
            spark, urls, ledger, ReplayTransport(responses, history), f"{work_dir}/round-{r}", archive_dir,
            policy=policy, chunk_urls=chunk_urls,
        )
        this = run.results().select("url", "outcome", "attempts", F.lit(r).alias("round"))
        rounds = this if rounds is None else rounds.unionByName(this)
        if this.where(F.col("outcome") == "archived").limit(1).count() == 0:
            break
    archived_round = F.min(F.when(F.col("outcome") == "archived", F.col("round")))
    return rounds.groupBy("url").agg(
        archived_round.cast("int").alias("archived_round"), F.sum("attempts").cast("int").alias("total_attempts")
    ).select(
        "url",
        F.when(F.col("archived_round").isNotNull(), F.lit("archived")).otherwise(F.lit("failed")).alias("outcome"),
        "archived_round",
        "total_attempts",
    )


def recrawl_error_pages(
    spark: SparkSession,
    urls: DataFrame,
    records: DataFrame,
    ledger: Ledger,
    transport: Transport,
    run_dir: str,
    archive_dir: str,
    retry_statuses: Sequence[int] = TEMPORARY_ERRORS,
    policy: RetryPolicy = RetryPolicy(),
    url_col: str = "url",
) -> DataFrame:
    """Fetch pages again whose latest response in the archive ``records`` is a temporary error.

    A crawl takes any HTTP status for success and never returns to such a page.  This job does, whether or not the ledger holds it.  New
    responses go to new archive files in ``archive_dir``, and archived URLs to the ledger if it lacks them.  Returns
    ``url, old_status, outcome, attempts, new_status``.  A run that stops is resumed by calling it again with the same ``run_dir``.
    """
    failing, progress = f"{run_dir}/failing", f"{run_dir}/_failing"
    if not _exists(progress):
        captured = latest_capture_per_url(records).where(F.col("status").isin(*retry_statuses))
        known = fetchable_urls(urls.select(F.col(url_col).alias("url")), "url")
        captured.join(known, "url", "left_semi").select("url", F.col("status").alias("old_status")).write.mode("overwrite").parquet(failing)
        _write_text(progress, "")
    before = spark.read.schema("url string, old_status int").parquet(failing)
    # The run keeps a ledger of its own, as the crawl's ledger would rule out the very pages to fetch.
    run = resumable_crawl(spark, before, Ledger(f"{run_dir}/fetched"), transport, f"{run_dir}/crawl", archive_dir, policy=policy)
    results = run.results()
    ledger.append(results.where("outcome = 'archived'").select("url").join(ledger.completed(spark), "url", "left_anti"))
    return before.join(results, "url").select("url", "old_status", "outcome", "attempts", F.col("status").alias("new_status"))


def http_envelope(responses: DataFrame) -> DataFrame:
    """Status line and CRLF-terminated header block of each response."""
    block = F.array_join(
        F.transform("headers", lambda h: F.concat(h.getField("name"), F.lit(": "), h.getField("value"), F.lit("\r\n"))),
        "",
    )
    status_line = F.concat(F.col("status").cast("string"), F.lit(" "), F.coalesce(F.col("reason"), F.lit("")))
    return responses.select("url", "protocol", status_line.alias("status_line"), block.alias("header_block"))


def archivable_responses(responses: DataFrame, retries: int = 3) -> DataFrame:
    """Recorded responses that a crawl with ``retries`` retries would archive."""
    return responses.where(F.col("error_kind").isNull() & (F.col("failing_attempts") <= retries))


def write_response_archive(responses: DataFrame, archive_dir: str) -> None:
    """Write responses as WARC response records, one gzip member each."""
    write_warc(
        responses.select(
            F.lit("response").alias("record_type"),
            F.col("url").alias("target_uri"),
            F.col("status").alias("http_status"),
            F.col("reason").alias("http_reason"),
            F.col("protocol").alias("http_protocol"),
            F.col("headers").alias("http_headers"),
            "payload",
        ),
        archive_dir,
    )


# Jobs over a folder of tables: each takes (spark, base folder).  The replayed
# web is the table of served responses; the ledger starts from the earlier
# crawl's ledger lines.


def _setup(spark: SparkSession, base: str, name: str):
    ship_package(spark)
    root = fresh_dir(spark, name)
    seed = read_table(spark, base, LEDGER, ["line"])
    ledger = Ledger(f"{root}/ledger", seed=seed)
    urls = read_table(spark, base, REQUESTS, ["notice_url"]).select(F.col("notice_url").alias("url"))
    transport = ReplayTransport(read_table(spark, base, RESPONSES))
    return root, seed, ledger, urls, transport


def _crawl_once(spark: SparkSession, base: str, name: str):
    root, seed, ledger, urls, transport = _setup(spark, base, name)
    run = resumable_crawl(spark, urls, ledger, transport, f"{root}/run", f"{root}/archive")
    return root, seed, ledger, run


def run_resumable_crawl(spark: SparkSession, base: str) -> DataFrame:
    _, _, _, run = _crawl_once(spark, base, "crawl")
    return run.results().select(*RESULT_COLUMNS)


def run_fetch_attempt_log(spark: SparkSession, base: str) -> DataFrame:
    """Every attempt of a crawl, with its error and the wait after it."""
    _, _, _, run = _crawl_once(spark, base, "crawl")
    return attempt_log(run.results())


def run_crawl_report(spark: SparkSession, base: str) -> DataFrame:
    """One row on a crawl: URLs read, skipped, queued, archived and failed, and how far the ledger has come."""
    _, seed, ledger, run = _crawl_once(spark, base, "crawl")
    start = run.start_stats().first().asDict()
    ends = run.results().agg(
        F.count_if(F.col("outcome") == "archived").alias("archived"), F.count_if(F.col("outcome") == "failed").alias("failed")).first().asDict()
    grown = ledger_progress(clean_ledger(seed), ledger.completed(spark)).first()
    row = start | ends | {"initially_completed": grown.before, "newly_completed": grown.added, "total_completed": grown.after}
    return spark.createDataFrame([tuple(row[c] for c in CRAWL_REPORT)], ", ".join(f"{c} long" for c in CRAWL_REPORT))


def run_fetch_stats(spark: SparkSession, base: str) -> DataFrame:
    _, _, _, run = _crawl_once(spark, base, "crawl")
    return fetch_stats(run.results())


def run_ledger_progress(spark: SparkSession, base: str) -> DataFrame:
    _, seed, ledger, _ = _crawl_once(spark, base, "crawl")
    return ledger_progress(clean_ledger(seed), ledger.completed(spark))


def run_ledger_append(spark: SparkSession, base: str) -> DataFrame:
    root, _, _, _ = _crawl_once(spark, base, "crawl")
    path = f"{root}/ledger"
    if not _exists(path):
        return spark.createDataFrame([], "url string")
    return spark.read.text(path).select(F.col("value").alias("url"))


def run_crawl_resume_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """Stop after the first committed chunk of four, then resume to the end."""
    root, _, ledger, urls, transport = _setup(spark, base, "crawl-resumed")
    first = resumable_crawl(spark, urls, ledger, transport, f"{root}/run", f"{root}/archive",
                            chunks=4, stop_after_chunks=1)
    if not first.finished:
        resumable_crawl(spark, urls, ledger, transport, f"{root}/run", f"{root}/archive", chunks=4)
    return first.results().select(*RESULT_COLUMNS)


def run_crawl_until_settled(spark: SparkSession, base: str) -> DataFrame:
    root, _, ledger, urls, _ = _setup(spark, base, "crawl-settled")
    return crawl_until_settled(spark, urls, ledger, read_table(spark, base, RESPONSES), f"{root}/runs",
                               f"{root}/archive")


def run_recrawl_error_pages(spark: SparkSession, base: str) -> DataFrame:
    root, _, ledger, urls, transport = _setup(spark, base, "recrawl")
    records = read_table(spark, base, WARC_RECORDS, ["warc_file", "record_index", "record_type", "warc_date", "target_uri", "http_status"])
    return recrawl_error_pages(spark, urls, records, ledger, transport, f"{root}/run", f"{root}/archive")


def run_http_envelope(spark: SparkSession, base: str) -> DataFrame:
    return http_envelope(read_table(spark, base, RESPONSES, ["url", "protocol", "status", "reason", "headers"]))


def run_write_warc_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive the responses a default crawl keeps, then read the archive back."""
    ship_package(spark)
    out = fresh_dir(spark, "response-archive")
    write_response_archive(archivable_responses(read_table(spark, base, RESPONSES)), out)
    return read_warc(spark, out).select(
        F.col("target_uri").alias("url"),
        F.col("http_status").alias("status"),
        F.col("http_protocol").alias("protocol"),
        "payload",
        F.transform("http_headers", lambda h: h.getField("name")).alias("header_names"),
    )


# Expected-result SQL (DuckDB) for a replayed crawl: the outcome of every URL of a frontier.
_REPLAY_SQL = """
SELECT url,
       CASE WHEN fa IS NOT NULL AND coalesce(ek, '') <> 'invalid_url' AND fa <= 3 THEN 'archived' ELSE 'failed' END
         AS outcome,
       CAST(CASE WHEN ek = 'invalid_url' AND fa IS NOT NULL THEN 1
                 WHEN fa IS NOT NULL AND fa <= 3 THEN fa + 1 ELSE 4 END AS INTEGER) AS attempts,
       CASE WHEN fa IS NOT NULL AND coalesce(ek, '') <> 'invalid_url' AND fa <= 3 THEN status END AS status,
       CAST(CASE WHEN ek = 'invalid_url' AND fa IS NOT NULL THEN 0
                 WHEN fa IS NOT NULL AND fa <= 3 THEN 2 * (pow(2, fa) - 1) ELSE 14 END AS DOUBLE) AS wait_seconds
FROM (SELECT f.url, s.failing_attempts AS fa, s.error_kind AS ek, s.status
      FROM ({frontier}) f LEFT JOIN served_responses s ON s.url = f.url)"""

_NOTICE_URLS_SQL = "SELECT DISTINCT notice_url AS url FROM takedown_requests WHERE (notice_url LIKE 'http://%' OR notice_url LIKE 'https://%')"

RESUMABLE_CRAWL_SQL = _REPLAY_SQL.format(frontier=f"{_NOTICE_URLS_SQL} AND notice_url NOT IN (SELECT url FROM ({CLEAN_LEDGER_SQL}))")

RECRAWL_ERROR_PAGES_SQL = f"""
SELECT url, c.status AS old_status, r.outcome, r.attempts, r.status AS new_status
FROM ({_REPLAY_SQL.format(frontier=_NOTICE_URLS_SQL)}) r JOIN ({LATEST_CAPTURE_PER_URL_SQL}) c USING (url) WHERE c.status IN (429, 500, 502, 503, 504)"""

FETCH_ATTEMPT_LOG_SQL = f"""
WITH a AS (SELECT r.*, unnest(range(1, attempts + 1)) AS attempt FROM ({RESUMABLE_CRAWL_SQL}) r)
SELECT a.url, CAST(attempt AS INTEGER) AS attempt, CASE WHEN attempt < attempts THEN 'retried' ELSE outcome END AS result,
       CASE WHEN attempt = attempts THEN a.status END AS status,
       CASE WHEN attempt < attempts OR outcome = 'failed' THEN s.error_kind END AS error_kind,
       CASE WHEN attempt < attempts THEN pow(2.0, attempt) ELSE 0.0 END AS wait_seconds
FROM a LEFT JOIN served_responses s ON s.url = a.url"""

FETCH_STATS_SQL = f"""
SELECT outcome, status, count(*) AS urls, CAST(sum(attempts) AS BIGINT) AS attempts
FROM ({RESUMABLE_CRAWL_SQL}) GROUP BY ALL"""

LEDGER_APPEND_SQL = f"SELECT url FROM ({RESUMABLE_CRAWL_SQL}) WHERE outcome = 'archived'"

HTTP_ENVELOPE_SQL = """
SELECT url, protocol, CAST(status AS VARCHAR) || ' ' || coalesce(reason, '') AS status_line,
       array_to_string(list_transform(headers, lambda h: h.name || ': ' || h.value || chr(13) || chr(10)), '')
         AS header_block
FROM served_responses"""
