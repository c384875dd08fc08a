"""The rules of live fetching, with a stub in place of the network."""

from __future__ import annotations

import http.client
import io
import socket
import time
import urllib.error

import pytest

from noticeflow.operators.fetch import HttpTransport, RetryPolicy, fetch, fetch_one, fetch_rows
from noticeflow.plans import crawl
from tests.oracle import assert_same, duck

POLICY = RetryPolicy(retries=2, base_delay=0.01, timeout=0.3)


class Answer(io.BytesIO):
    status, reason, version, headers = 200, "OK", 11, {"Content-Type": "text/html", "Transfer-Encoding": "chunked"}


class Stub(HttpTransport):
    """Answers each attempt with the next of ``steps``: an error to raise, or a function that answers."""

    def __init__(self, *steps, **options):
        super().__init__(**options)
        self.steps = list(steps)

    def connect(self, url, timeout):
        step = self.steps.pop(0) if len(self.steps) > 1 else self.steps[0]
        if isinstance(step, Exception):
            raise step
        return step()


class Slow(Answer):
    def read(self, n=-1):
        time.sleep(0.05)
        return b"x"


RETRIED = [
    (TimeoutError("read"), "timeout"), (urllib.error.URLError(TimeoutError("connect")), "timeout"), (urllib.error.URLError(socket.gaierror(-2, "no such name")), "name_lookup"),
    (ConnectionResetError("reset"), "connection_reset"), (http.client.RemoteDisconnected("closed"), "connection_reset"), (http.client.BadStatusLine("?"), "protocol_error"),
    (http.client.IncompleteRead(b""), "protocol_error"), (urllib.error.URLError(OSError("unreachable")), "connection"),
]


@pytest.mark.parametrize("error,kind", RETRIED, ids=lambda x: x if isinstance(x, str) else type(x).__name__)
def test_client_errors_are_retried(error, kind):
    url, outcome, attempts, status, waited, *_, payload, _, failures = fetch_one(Stub(error, lambda: Answer(b"body")), None, {"url": "https://n.example/"}, POLICY)
    assert (outcome, attempts, status, payload, failures) == ("archived", 2, 200, b"body", [kind]) and waited == pytest.approx(0.01)
    found = fetch_one(Stub(error), None, {"url": "https://n.example/"}, POLICY)
    assert found[1:3] == ("failed", 3) and found[4] == pytest.approx(0.03) and found[-1] == [kind] * 3


@pytest.mark.parametrize("error", [ValueError("unknown url type"), http.client.InvalidURL("port"), urllib.error.URLError("no host given"), KeyError("bug")], ids=lambda e: type(e).__name__)
def test_other_errors_end_a_url_at_once(error):
    found = fetch_one(Stub(error), None, {"url": "x"}, POLICY)
    assert found[1:3] == ("failed", 1) and found[4] == 0


def test_whole_attempt_has_one_time_limit():
    for step in (lambda: Slow(b""), lambda: time.sleep(1)):
        start = time.monotonic()
        found = fetch_one(Stub(step), None, {"url": "https://n.example/"}, RetryPolicy(retries=0, timeout=0.3))
        assert found[1] == "failed" and found[-1] == ["timeout"] and 0.25 < time.monotonic() - start < 0.8


def test_error_statuses_are_answers():
    error = urllib.error.HTTPError("https://n.example/", 404, "Not Found", {"Server": "x"}, io.BytesIO(b"gone"))
    found = fetch_one(Stub(error), None, {"url": "https://n.example/"}, POLICY)
    assert found[1:4] == ("archived", 1, 404) and found[9] == b"gone"


def test_a_task_fetches_several_urls_at_once():
    def answer():
        time.sleep(0.1)
        return Answer(b"x")

    start, rows = time.monotonic(), [{"url": f"https://n.example/{k}"} for k in range(40)]
    found = list(fetch_rows(Stub(answer, at_once=10), None, iter(rows), POLICY))
    assert [r[0] for r in found] == [r["url"] for r in rows] and time.monotonic() - start < 2


def test_live_transport_runs_as_a_job(spark):
    frontier = spark.createDataFrame([(f"nothing://{k}.example/",) for k in range(20)], "url string")
    rows = fetch(frontier, HttpTransport(), RetryPolicy(), partitions=3).collect()
    assert len(rows) == 20 and all((r.outcome, r.attempts, r.failures) == ("failed", 1, ["invalid_url"]) for r in rows)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_attempt_log(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(crawl.run_fetch_attempt_log(spark, base), duck(base), crawl.FETCH_ATTEMPT_LOG_SQL)


def test_file_that_could_not_be_finished_is_absent(tmp_path):
    class Broken(str):
        def encode(self, *_):
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        crawl._write_text(str(tmp_path / "_plan"), Broken("3 4"))
    assert not crawl._exists(str(tmp_path / "_plan"))
    crawl._write_text(str(tmp_path / "_plan"), "3 4")
    assert crawl._read_text(str(tmp_path / "_plan")) == "3 4"
