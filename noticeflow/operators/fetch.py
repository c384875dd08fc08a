"""Fetching URLs as a Spark job, with retries and a pluggable transport.

Each URL gets up to ``retries + 1`` attempts of at most ``timeout`` seconds each.  A retryable failure
(timeout, failed connection or name lookup, protocol error) waits ``base_delay * 2**i`` seconds after
the ``i``-th failed attempt (counting from 0) before the next one; any other
failure ends the URL at once.  Any HTTP status, 404 and 503 included, is a
success: the response is kept and archived.  The kind of every failure is kept, so that a crawl can be
told attempt by attempt (:func:`attempt_log`).

The transport decides how URLs reach the fetch tasks and how one attempt is
made:

* :class:`HttpTransport` fetches over the network with ``urllib``, several URLs at once in each task, so
  that a Spark core doesn't idle while one URL waits.  It
  spreads the frontier over ``tasks_per_host`` tasks per host (a salt on the
  URL hash), which bounds the load on any one site while a host holding a
  third of all URLs still runs in parallel.
* :class:`ReplayTransport` answers from a table of recorded responses
  (``url, failing_attempts, error_kind, status, reason, protocol, headers,
  payload``), joined to the frontier by URL.  Its attempts are deterministic
  and it only records waits instead of sleeping, which makes crawls
  repeatable for tests and for re-processing recorded traffic.

Fetching runs once per URL inside ``mapInArrow``; callers write its output in
a single action, since a recomputed fetch would hit the web again.  The
number of fetch tasks is set from the number of URLs (``partitions``), not
left to adaptive execution: a frontier is small in bytes but slow to fetch,
so coalescing its shuffle by size would put a whole crawl in a few tasks.
"""

from __future__ import annotations

import datetime as dt
import queue
import threading
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from noticeflow.functions.urls import url_host
from noticeflow.operators.joins import small_tasks
from noticeflow.operators.rows import batch_rows
from noticeflow.session import fresh_dir

HEADERS_TYPE = ArrayType(StructType([StructField("name", StringType()), StructField("value", StringType())]))
FETCH_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("outcome", StringType()),
        StructField("attempts", IntegerType()),
        StructField("status", IntegerType()),
        StructField("wait_seconds", DoubleType()),
        StructField("error", StringType()),
        StructField("protocol", StringType()),
        StructField("reason", StringType()),
        StructField("headers", HEADERS_TYPE),
        StructField("payload", BinaryType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("failures", ArrayType(StringType())),
    ]
)
_ARROW_HEADERS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_ARROW_TYPES = [
    pa.string(), pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.string(), pa.string(), pa.string(),
    _ARROW_HEADERS, pa.binary(), pa.timestamp("us"), pa.list_(pa.string()),
]
MAX_OUTPUT_BATCH_BYTES = 64 << 20
READ_BYTES = 1 << 16


@dataclass(frozen=True)
class RetryPolicy:
    retries: int = 3
    base_delay: float = 2.0
    timeout: float = 30.0

    def delay(self, failed_index: int) -> float:
        return self.base_delay * (2**failed_index)


class FetchError(Exception):
    """A failed attempt of a known ``kind``, after which the URL is given up."""

    def __init__(self, message: str, kind: str | None = None):
        super().__init__(message)
        self.kind = kind


class RetryableError(FetchError):
    """A failure worth another attempt (timeout, failed connection, protocol error)."""


@dataclass
class Response:
    status: int
    reason: str | None
    protocol: str | None
    headers: list[dict]
    payload: bytes


class Transport:
    """How a frontier is laid out over tasks and how one attempt is made."""

    sleeps = True
    at_once = 1  # URLs that a task fetches at the same time

    def attach(self, frontier: DataFrame) -> DataFrame:
        """The frontier with whatever else the fetch tasks need to know of each URL.  A crawl asks once, before it cuts its frontier into chunks."""
        return frontier

    def prepare(self, frontier: DataFrame, partitions: int = 0) -> DataFrame:
        """The frontier laid out over ``partitions`` tasks (0: transport's choice)."""
        return frontier.repartition(partitions, "url") if partitions > 0 else frontier

    def worker(self) -> "Transport":
        """The part shipped to fetch tasks (must not hold DataFrames)."""
        return self

    def open(self):
        return None

    def get(self, session, row: dict, attempt: int, policy: RetryPolicy) -> Response:
        raise NotImplementedError


class _ReplayWorker(Transport):
    sleeps = False

    def get(self, session, row, attempt, policy):
        failing = row.get("_failing")
        if failing is None:
            raise RetryableError("timeout: no answer")
        if row.get("_error_kind") == "invalid_url":
            raise FetchError("invalid URL", "invalid_url")
        if (row.get("_prior") or 0) + attempt <= failing:
            raise RetryableError(row.get("_error_kind") or "timeout", row.get("_error_kind"))
        return Response(row["_status"], row.get("_reason"), row.get("_protocol"), row.get("_headers") or [],
                        bytes(row.get("_payload") or b""))


def stored_by_url(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Recorded responses, written once in buckets by URL, for transports that answer several crawls.

    Each crawl then reads them where they lie, instead of sending all of them between tasks again.  Rows without a URL answer nothing and are left out.
    """
    # With fewer buckets than Spark has tasks in a shuffle, it would deal the rows out anew.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), small_tasks(responses))
    table = f"responses_{uuid.uuid4().hex}"
    dealt = responses.where(F.col("url").isNotNull()).repartition(buckets, "url")
    dealt.write.bucketBy(buckets, "url").option("path", fresh_dir(spark, "responses")).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name; the files stay, as they have a path of their own
    return stored


class ReplayTransport(Transport):
    """Answers from recorded responses; see the module doc.

    ``prior_attempts`` (``url, prior_attempts``) carries attempts made by
    earlier runs, so failures count across runs.
    """

    def __init__(self, responses: DataFrame, prior_attempts: DataFrame | None = None):
        self.responses = responses
        self.prior_attempts = prior_attempts

    def attach(self, frontier: DataFrame) -> DataFrame:
        served = self.responses.select(
            "url",
            F.col("failing_attempts").alias("_failing"),
            F.col("error_kind").alias("_error_kind"),
            F.col("status").alias("_status"),
            F.col("reason").alias("_reason"),
            F.col("protocol").alias("_protocol"),
            F.col("headers").alias("_headers"),
            F.col("payload").alias("_payload"),
        )
        out = frontier.select("url").join(served, "url", "left")
        if self.prior_attempts is not None:
            out = out.join(self.prior_attempts.select("url", F.col("prior_attempts").alias("_prior")), "url", "left")
        else:
            out = out.withColumn("_prior", F.lit(0))
        return out

    def prepare(self, frontier: DataFrame, partitions: int = 0) -> DataFrame:
        out = frontier if "_failing" in frontier.columns else self.attach(frontier)
        return out.repartition(partitions, "url") if partitions > 0 else out

    def worker(self) -> Transport:
        return _ReplayWorker()


class HttpTransport(Transport):
    """Live HTTP GET with ``urllib`` (up to 10 redirects, any status kept)."""

    def __init__(self, user_agent: str = "noticeflow-crawler/0.1", tasks_per_host: int = 4, partitions: int = 0, at_once: int = 8):
        self.user_agent = user_agent
        self.tasks_per_host = max(1, tasks_per_host)
        self.partitions = partitions
        self.at_once = max(1, at_once)

    def prepare(self, frontier: DataFrame, partitions: int = 0) -> DataFrame:
        salt = F.pmod(F.xxhash64("url"), F.lit(self.tasks_per_host))
        keys = [url_host("url"), salt]
        n = self.partitions or partitions
        if n > 0:
            return frontier.repartition(n, *keys)
        return frontier.repartition(*keys)

    def connect(self, url: str, timeout: float):
        """Send the request; the answer's body is still to be read."""
        import urllib.request

        return urllib.request.urlopen(urllib.request.Request(url, headers={"User-Agent": self.user_agent}), timeout=timeout)

    def _answer(self, url: str, seconds: float) -> Response:
        import urllib.error

        deadline, parts = time.monotonic() + seconds, []
        try:
            answer = self.connect(url, seconds)
        except urllib.error.HTTPError as err:  # any status is an answer
            answer = err
        with answer:
            # In pieces, so that a server that sends slowly can't hold on to the thread.
            while part := answer.read(READ_BYTES):
                parts.append(part)
                if time.monotonic() > deadline:
                    raise TimeoutError("the body took too long")
            return self._response(answer.status, answer.reason, getattr(answer, "version", None), answer.headers, b"".join(parts))

    def get(self, session, row, attempt, policy):
        import http.client
        import socket
        import urllib.error

        try:
            return within(policy.timeout, lambda: self._answer(row["url"], policy.timeout))
        except (http.client.InvalidURL, ValueError) as err:
            raise FetchError(str(err), "invalid_url") from None
        except (OSError, http.client.HTTPException) as err:
            cause = err.reason if isinstance(err, urllib.error.URLError) else err
            if isinstance(cause, str):  # no attempt was made: no host, or no web address
                raise FetchError(cause, "invalid_url") from None
            kinds = ((TimeoutError, "timeout"), (socket.gaierror, "name_lookup"), (ConnectionResetError, "connection_reset"), (http.client.HTTPException, "protocol_error"))
            raise RetryableError(str(err), next((kind for error, kind in kinds if isinstance(cause, error)), "connection")) from None

    @staticmethod
    def _response(status, reason, version, headers, body) -> Response:
        # http.client has already undone chunking, so that header no longer applies.
        pairs = [{"name": k, "value": v} for k, v in headers.items() if k.lower() != "transfer-encoding"]
        protocol = {10: "HTTP/1.0", 11: "HTTP/1.1"}.get(version, "HTTP/1.1")
        return Response(int(status), str(reason) if reason is not None else None, protocol, pairs, body)


def within(seconds: float, call: Callable[[], Response]) -> Response:
    """The result of ``call``, or ``TimeoutError`` once ``seconds`` have passed, name lookup and redirects included."""
    done: queue.SimpleQueue = queue.SimpleQueue()

    def run() -> None:
        try:
            done.put((call(), None))
        except Exception as err:
            done.put((None, err))

    threading.Thread(target=run, daemon=True).start()
    try:
        found, error = done.get(timeout=seconds)
    except queue.Empty:
        raise TimeoutError(f"no answer within {seconds:g} seconds") from None
    if error is not None:
        raise error
    return found


def fetch_one(transport: Transport, session, row: dict, policy: RetryPolicy) -> tuple:
    """Output tuple (see ``FETCH_SCHEMA``) for one URL."""
    waited, failures = 0.0, []
    while True:
        attempt = len(failures) + 1
        try:
            resp = transport.get(session, row, attempt, policy)
        except Exception as err:
            failures.append(err.kind if isinstance(err, FetchError) else type(err).__name__)
            if not isinstance(err, RetryableError) or attempt > policy.retries:
                told = str(err) if isinstance(err, RetryableError) else f"{type(err).__name__}: {err}"
                return (row["url"], "failed", attempt, None, waited, told, None, None, None, None, None, failures)
            pause = policy.delay(attempt - 1)
            waited += pause
            if transport.sleeps:
                time.sleep(pause)
            continue
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return (row["url"], "archived", attempt, resp.status, waited, None, resp.protocol, resp.reason,
                resp.headers, resp.payload, now, failures)


def fetch_rows(worker: Transport, session, rows: Iterator[dict], policy: RetryPolicy) -> Iterator[tuple]:
    """Outcomes in the order of ``rows``, of which ``worker.at_once`` are fetched at the same time."""
    if worker.at_once == 1:
        yield from (fetch_one(worker, session, row, policy) for row in rows)
        return
    with ThreadPoolExecutor(worker.at_once) as pool:
        running: deque = deque()
        for row in rows:
            running.append(pool.submit(fetch_one, worker, session, row, policy))
            # A few finished answers may wait for a slow one, but no more.
            if len(running) >= 4 * worker.at_once:
                yield running.popleft().result()
        while running:
            yield running.popleft().result()


def attempt_log(results: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """One row per attempt at each URL of ``results``, from 1: how it ended, and the wait before the next one.

    ``result`` is ``archived``, ``retried`` (another attempt follows) or ``failed``; ``error_kind`` says why an attempt failed, if known.
    """
    attempts = results.select("*", F.explode(F.sequence(F.lit(1), "attempts")).alias("attempt"))
    retried, archived = F.col("attempt") < F.col("attempts"), F.col("outcome") == "archived"
    return attempts.select(
        "url", "attempt", F.when(retried, F.lit("retried")).when(archived, F.lit("archived")).otherwise(F.lit("failed")).alias("result"),
        F.when(~retried & archived, F.col("status")).alias("status"), F.get("failures", F.col("attempt") - 1).alias("error_kind"),
        F.when(retried, policy.base_delay * F.pow(F.lit(2.0), F.col("attempt") - 1)).otherwise(F.lit(0.0)).alias("wait_seconds"))


def fetch(
    frontier: DataFrame, transport: Transport, policy: RetryPolicy = RetryPolicy(), partitions: int = 0
) -> DataFrame:
    """Fetch every URL of ``frontier`` (column ``url``); one row per input row.

    ``partitions`` > 0 fixes the number of fetch tasks.
    """
    names = [f.name for f in FETCH_SCHEMA.fields]
    worker = transport.worker()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        session = worker.open()
        rows, size = [], 0
        for out in fetch_rows(worker, session, (row for batch in batches for row in batch_rows(batch)), policy):
            rows.append(out)
            size += len(out[9] or b"")
            if size >= MAX_OUTPUT_BATCH_BYTES:
                yield _batch(rows, names)
                rows, size = [], 0
        if rows:
            yield _batch(rows, names)

    return transport.prepare(frontier, partitions).mapInArrow(run, FETCH_SCHEMA)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=t) for c, t in zip(cols, _ARROW_TYPES)], names=names)
