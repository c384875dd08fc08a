"""Replayed crawls: outcomes, archives, ledger, resume and repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from noticeflow.operators.fetch import ReplayTransport, RetryPolicy, stored_by_url
from noticeflow.plans import crawl as c
from noticeflow.plans.frontier import latest_capture_per_url
from noticeflow.sources.ledger import Ledger
from noticeflow.sources.warc import read_warc
from tests.oracle import assert_same, duck

CASES = [
    (c.run_resumable_crawl, c.RESUMABLE_CRAWL_SQL),
    (c.run_fetch_stats, c.FETCH_STATS_SQL),
    (c.run_ledger_append, c.LEDGER_APPEND_SQL),
    (c.run_crawl_resume_after_stop, c.RESUMABLE_CRAWL_SQL),
    (c.run_http_envelope, c.HTTP_ENVELOPE_SQL),
    (c.run_recrawl_error_pages, c.RECRAWL_ERROR_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__[4:] for x in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


RESP = ("url string, failing_attempts int, error_kind string, status int, reason string, protocol string, "
        "headers array<struct<name:string,value:string>>, payload binary")


def _web(spark):
    # Recorded answers made up for the test.
    hdr = [("Content-Type", "text/html")]
    return spark.createDataFrame([
        ("http://a/ok", 0, None, 200, "OK", "HTTP/1.1", hdr, b"<p>ok</p>"),
        ("http://a/404", 0, None, 404, "Not Found", "HTTP/1.1", hdr, b""),
        ("http://a/slow", 2, "timeout", 200, "OK", "HTTP/1.1", hdr, b"late"),
        ("http://a/down", 4, "connection_reset", 503, "Unavailable", "HTTP/1.1", hdr, b""),
        ("http://a/bad", 99, "invalid_url", 200, "OK", "HTTP/1.1", hdr, b""),
    ], RESP)


def _urls(spark):
    rows = ["http://a/ok", "http://a/404", "http://a/slow", "http://a/down", "http://a/bad", "http://a/none",
            "http://a/ok", "HTTP://a/x", None, "http://a/done"]
    return spark.createDataFrame([(u,) for u in rows], "url string")


def test_outcomes_archive_and_ledger(spark, tmp_path):
    ledger = Ledger(str(tmp_path / "ledger"), seed=spark.createDataFrame([("\thttp://a/done ",)], "line string"))
    run = c.resumable_crawl(spark, _urls(spark), ledger, ReplayTransport(_web(spark)), str(tmp_path / "run"),
                            str(tmp_path / "archive"))
    got = {r.url: (r.outcome, r.attempts, r.status, r.wait_seconds) for r in run.results().collect()}
    assert got == {
        "http://a/ok": ("archived", 1, 200, 0.0),
        "http://a/404": ("archived", 1, 404, 0.0),
        "http://a/slow": ("archived", 3, 200, 6.0),
        "http://a/down": ("failed", 4, None, 14.0),
        "http://a/bad": ("failed", 1, None, 0.0),
        "http://a/none": ("failed", 4, None, 14.0),
    }
    archived = {r.target_uri: bytes(r.payload) for r in read_warc(spark, str(tmp_path / "archive")).collect()}
    assert archived == {"http://a/ok": b"<p>ok</p>", "http://a/404": b"", "http://a/slow": b"late"}
    assert sorted(r.url for r in ledger.completed(spark).collect()) == [
        "http://a/404", "http://a/done", "http://a/ok", "http://a/slow"]
    rep = run.report().first()
    assert (rep.urls_read, rep.invalid, rep.completed, rep.queued, rep.archived, rep.failed) == (10, 2, 1, 7, 3, 3)
    # A second run fetches only the earlier failures and keeps the archive.
    again = c.resumable_crawl(spark, _urls(spark), ledger, ReplayTransport(_web(spark)), str(tmp_path / "run2"),
                              str(tmp_path / "archive"))
    assert sorted(r.url for r in again.results().collect()) == ["http://a/bad", "http://a/down", "http://a/none"]
    assert read_warc(spark, str(tmp_path / "archive")).count() == 3


def test_a_crawl_goes_through_its_input_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    urls = _urls(spark).mapInArrow(counted, "url string")
    run = c.resumable_crawl(spark, urls, Ledger(str(tmp_path / "ledger")), ReplayTransport(_web(spark)), str(tmp_path / "run"), str(tmp_path / "archive"))
    assert run.results().count() == 7 and read.value == 10


def test_repeated_urls_are_fetched_each_time_if_wanted(spark, tmp_path):
    ledger = Ledger(str(tmp_path / "ledger"), seed=spark.createDataFrame([("http://a/done",)], "line string"))
    run = c.resumable_crawl(spark, _urls(spark), ledger, ReplayTransport(_web(spark)), str(tmp_path / "run"), str(tmp_path / "archive"), dedupe=False)
    assert sorted(r.url for r in run.results().collect()) == [
        "http://a/404", "http://a/bad", "http://a/down", "http://a/none", "http://a/ok", "http://a/ok", "http://a/slow"]


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_resume_equals_unbroken_run(spark, sf001, tmp_path, stop_after):
    from noticeflow.sources.tables import read_table

    urls = read_table(spark, sf001, "takedown_requests", ["notice_url"]).select(F.col("notice_url").alias("url"))
    seed = read_table(spark, sf001, "crawl_ledger", ["line"])
    web = read_table(spark, sf001, "served_responses")

    def go(name, **kw):
        led = Ledger(str(tmp_path / name / "ledger"), seed=seed)
        return c.resumable_crawl(spark, urls, led, ReplayTransport(web), str(tmp_path / name / "run"),
                                 str(tmp_path / name / "archive"), chunks=4, **kw), led

    whole, _ = go("whole")
    part, led = go("part", stop_after_chunks=stop_after)
    assert not part.finished
    rest, _ = go("part")
    assert rest.finished
    cols = list(c.RESULT_COLUMNS)
    assert sorted(whole.results().select(cols).collect()) == sorted(part.results().select(cols).collect())
    archived = read_warc(spark, str(tmp_path / "part" / "archive"))
    assert archived.count() == archived.select("target_uri").distinct().count()
    assert archived.count() == whole.results().where("outcome = 'archived'").count()


@pytest.mark.parametrize("step", ["fetched", "archived", "half published", "in ledger"])
def test_a_stop_at_any_step_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, step):
    hosts = [f"http://h/{k}" for k in range(40)]
    web = spark.createDataFrame([(u, 0, None, 200, "OK", "HTTP/1.1", [], u.encode()) for u in hosts], RESP)
    urls = spark.createDataFrame([(u,) for u in hosts[:30]], "url string")
    ledger, archive = Ledger(str(tmp_path / "ledger")), tmp_path / "archive"

    def go(given):
        return c.resumable_crawl(spark, given, ledger, ReplayTransport(web), str(tmp_path / "run"), str(archive), chunks=2, urls_per_task=5)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if step == "fetched":
            patch.setattr(c, "write_warc", stop)
        elif step in ("archived", "half published"):
            patch.setattr(Ledger, "append", stop)
        else:
            write = c._write_text
            patch.setattr(c, "_write_text", lambda path, text: stop() if "_committed" in path else write(path, text))
        with pytest.raises(KeyboardInterrupt):
            go(urls)
    if step == "half published":
        sorted(archive.glob("*.warc.gz"))[0].unlink()
    # URLs that came up since then wait for the next run.
    run = go(spark.createDataFrame([(u,) for u in hosts], "url string"))
    assert run.finished and sorted(r.url for r in run.results().collect()) == sorted(hosts[:30])
    assert sorted(r.target_uri for r in read_warc(spark, str(archive)).collect()) == sorted(hosts[:30])
    assert sorted(r.url for r in ledger.completed(spark).collect()) == sorted(hosts[:30])


def test_recorded_responses_are_joined_once_and_chunks_stay_few(spark, tmp_path, monkeypatch):
    hosts = [f"http://h/{k}" for k in range(100)]
    web = spark.createDataFrame([(u, 0, None, 200, "OK", "HTTP/1.1", [], u.encode()) for u in hosts], RESP)
    joined = []

    class Counted(ReplayTransport):
        def attach(self, frontier):
            joined.append(1)
            return super().attach(frontier)

    monkeypatch.setattr(c, "MOST_CHUNKS", 3)
    run = c.resumable_crawl(spark, web.select("url"), Ledger(str(tmp_path / "ledger")), Counted(web), str(tmp_path / "run"), str(tmp_path / "archive"),
                            chunk_urls=1, urls_per_task=1)
    assert (run.chunks, len(joined)) == (3, 1)
    assert sorted((r.url, r.outcome, bytes(r.payload)) for r in run.results().collect()) == sorted((u, "archived", u.encode()) for u in hosts)


def test_error_pages_are_fetched_again(spark, tmp_path):
    # Pages and earlier captures made up for the test.
    day = dt.datetime(2024, 1, 1)
    captures = [("http://a/ok", 0, 503), ("http://a/404", 0, 503), ("http://a/404", 1, 200), ("http://a/slow", 0, 200), ("http://a/slow", 1, 429), ("http://a/down", 0, 500), ("http://b/unlisted", 0, 500)]
    archive = str(tmp_path / "archive")
    c.write_warc(spark.createDataFrame([("response", u, s, "HTTP/1.1", day + dt.timedelta(days=d), u.encode()) for u, d, s in captures],
                                       "record_type string, target_uri string, http_status int, http_protocol string, warc_date timestamp_ntz, payload binary"), archive)
    earlier = {f.name: f.read_bytes() for f in (tmp_path / "archive").glob("*.gz")}
    old = spark.createDataFrame(read_warc(spark, archive).collect(), read_warc(spark, archive).schema)
    ledger = Ledger(str(tmp_path / "ledger"), seed=spark.createDataFrame([("http://a/ok",)], "line string"))
    for _ in range(2):  # The second call finds everything done.
        found = c.recrawl_error_pages(spark, _urls(spark), old, ledger, ReplayTransport(_web(spark)), str(tmp_path / "run"), archive)
        assert {tuple(r) for r in found.collect()} == {
            ("http://a/ok", 503, "archived", 1, 200), ("http://a/slow", 429, "archived", 3, 200), ("http://a/down", 500, "failed", 4, None)}
        assert sorted(r.line for r in ledger.lines(spark).collect()) == ["http://a/ok", "http://a/slow"]
        now = {r.url: (r.status, r.captures) for r in latest_capture_per_url(read_warc(spark, archive)).collect()}
        assert now == {"http://a/ok": (200, 2), "http://a/slow": (200, 3), "http://a/404": (200, 2), "http://a/down": (500, 1), "http://b/unlisted": (500, 1)}
    assert earlier.items() <= {f.name: f.read_bytes() for f in (tmp_path / "archive").glob("*.gz")}.items()


def test_report_adds_up(spark, sf001):
    r = c.run_crawl_report(spark, sf001).first()
    outcomes = {x.outcome: x["count"] for x in c.run_resumable_crawl(spark, sf001).groupBy("outcome").count().collect()}
    assert (r.archived, r.failed) == (outcomes["archived"], outcomes["failed"])
    assert r.urls_read == r.invalid + r.completed + r.queued and r.distinct_queued == r.archived + r.failed
    assert r.total_completed == r.initially_completed + r.newly_completed and r.newly_completed == r.archived > 0


def test_until_settled(spark, tmp_path):
    web = _web(spark).union(spark.createDataFrame(
        [("http://a/later", 9, "timeout", 200, "OK", "HTTP/1.1", [], b"x")], RESP))
    urls = _urls(spark).union(spark.createDataFrame([("http://a/later",)], "url string"))
    out = c.crawl_until_settled(spark, urls, Ledger(str(tmp_path / "ledger")), web, str(tmp_path / "runs"),
                                str(tmp_path / "archive"), max_rounds=10)
    got = {r.url: (r.outcome, r.archived_round, r.total_attempts) for r in out.collect()}
    assert got["http://a/down"] == ("archived", 2, 5)
    assert got["http://a/later"] == ("archived", 3, 10)
    assert got["http://a/slow"] == ("archived", 1, 3)
    assert got["http://a/bad"] == ("failed", None, 4)
    assert got["http://a/none"] == ("failed", None, 16)


def test_write_warc_archive_round_trip(spark, sf001):
    from noticeflow.sources.tables import read_table

    back = c.run_write_warc_archive(spark, sf001)
    src = c.archivable_responses(read_table(spark, sf001, "served_responses"))
    want = {(r.url, r.status, r.protocol, bytes(r.payload), tuple(h.name for h in r.headers)) for r in src.collect()}
    got = {(r.url, r.status, r.protocol, bytes(r.payload), tuple(r.header_names)) for r in back.collect()}
    assert got == want and back.count() == src.count()


def test_stored_responses_stay_in_place_when_a_crawl_asks(spark, capsys):
    # Recorded answers made up for the test.
    rows = [("http://a/1", 200, b"one"), ("http://a/1", 404, b"two"), ("http://b/2", 200, b"x"), (None, 200, b"no address")]
    recorded = spark.createDataFrame([(url, 0, None, status, "OK", "HTTP/1.1", [], body) for url, status, body in rows], RESP)
    frontier = spark.createDataFrame([("http://a/1",), ("http://c/3",)], "url string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = stored_by_url(spark, recorded)
        asked = ReplayTransport(stored).attach(frontier)
        asked.explain()
        assert capsys.readouterr().out.count("Exchange") == 1  # of the frontier
        assert sorted((r.url, r._status or 0) for r in asked.collect()) == [("http://a/1", 200), ("http://a/1", 404), ("http://c/3", 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert stored.count() == 3 and stored.columns == recorded.columns
