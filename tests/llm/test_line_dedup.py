"""Shared lines are dropped as the SQL beside the code states."""

from __future__ import annotations

from noticeflow.llm import line_dedup
from noticeflow.llm.line_dedup import drop_shared_lines
from tests.oracle import assert_same, duck

LONG = "This line is long enough to be compared with others"


def test_report_matches_sql(spark, sf001):
    assert_same(line_dedup.run_shared_lines_report(spark, sf001), duck(sf001), line_dedup.SHARED_LINES_SQL)


def test_keeps_the_last_holder_and_other_lines(spark):
    docs = [(k, f"{k}\n  {LONG.upper() if k % 2 else LONG}\t\nend", "x") for k in range(5)]
    docs += [(None, LONG, "x"), (8, None, "x"), (9, "", "x"), (10, f"a\n{LONG[:20]}\n\n", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_lines string")
    rows = {r.doc_id: r for r in drop_shared_lines(spark, frame).collect()}
    assert all(rows[k].text == f"{k}\nend" and (rows[k].n_lines, rows[k].n_dropped) == (3, 1) for k in range(4))
    assert rows[4].text == docs[4][1] and rows[None].text == LONG
    assert rows[8].text == rows[9].text == "" and rows[8].n_lines == 1
    assert rows[10].text == docs[-1][1] and rows[10].n_dropped == 0


def test_long_document_and_empty_table(spark):
    shared = [f"{LONG} number {k}" for k in range(20_000)]
    docs = [(k, "\n".join(shared)) for k in range(5)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    dropped = {r.doc_id: r.n_dropped for r in drop_shared_lines(spark, frame).collect()}
    assert dropped == {0: 20_000, 1: 20_000, 2: 20_000, 3: 20_000, 4: 0}
    assert drop_shared_lines(spark, frame.limit(0)).count() == 0
