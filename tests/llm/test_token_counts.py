"""Documents are counted alike however blocks cut a file."""

from __future__ import annotations

import numpy as np
import pytest

from noticeflow.llm.token_counts import document_tokens

END = 9


def expected(tokens: list[int]) -> list[tuple[int, int, int]]:
    rows, first = [], 0
    for at, token in enumerate(tokens):
        if token == END:
            rows.append((len(rows), first, at - first))
            first = at + 1
    return rows + [(len(rows), first, len(tokens) - first)] * (first < len(tokens))


@pytest.mark.parametrize(("block", "group"), [(1 << 22, 1024), (7, 3), (1, 2)])
def test_counts_match_a_plain_loop(spark, tmp_path, block, group):
    rng = np.random.default_rng(12)
    files = {
        "mixed": rng.choice([1, 2, 3, END], 90, p=[0.4, 0.3, 0.2, 0.1]).tolist(), "closed": [1, 2, END, END, 3, END], "open": [1] * 40,
        "long, name": [1] * 50 + [END] + [2] * 30, "ends": [END] * 15, "empty": [],
    }
    rows = []
    for name, tokens in files.items():
        np.array(tokens, dtype="<u2").tofile(tmp_path / name)
        rows.append((str(tmp_path / name), len(tokens)))
    frame = spark.createDataFrame([*rows, rows[0], (None, 5), (rows[1][0], None)], "path string, n_tokens int")
    found = {name: [] for name in files}
    for r in document_tokens(spark, frame, END, block_tokens=block, group_blocks=group).collect():
        found[r.path.rsplit("/", 1)[1]].append((r.document, r.first_token, r.n_tokens))
    assert {name: sorted(x) for name, x in found.items()} == {name: expected(tokens) for name, tokens in files.items()}


def test_no_files(spark):
    assert document_tokens(spark, spark.createDataFrame([], "path string, n_tokens long"), END).count() == 0
