"""Owners and pairs of domains match plain searches over the same rows."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from noticeflow.operators.components import connected_components
from noticeflow.plans.entities import COTARGETED_DOMAINS_SQL, WHITE_SPACE, cotargeted_domains, owner_entities, run_cotargeted_domains, run_owner_entities
from tests.oracle import assert_same, duck

SPACES = re.compile(re.sub(r"\\x\{([0-9A-F]+)\}", lambda m: re.escape(chr(int(m[1], 16))), WHITE_SPACE))


def clean(name: str | None) -> str | None:
    return SPACES.sub(" ", unicodedata.normalize("NFC", name or "").lower()).strip(" ") or None


def plain_owners(rows):
    root: dict = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for _, owner_id, name in rows:
        if owner_id is not None and clean(name):
            root[find((1, clean(name)))] = find((0, owner_id))
    owners = defaultdict(list)
    for request_id, owner_id, name in rows:
        if owner_id is not None or clean(name):
            owners[find((0, owner_id) if owner_id is not None else (1, clean(name)))].append((request_id, owner_id, name if clean(name) else None))
    found = []
    for own in owners.values():
        names, ids = Counter(n for _, _, n in own if n is not None), {i for _, i, _ in own if i is not None}
        best = min(names, key=lambda n: (-names[n], n.encode())) if names else None
        found.append((min(ids, default=None), best, len(ids), len(names), len({r for r, _, _ in own if r is not None})))
    return sorted(found, key=str)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_owners_match_plain_search(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duck(base).execute("SELECT request_id, owner_id, owner_name FROM takedown_requests").fetchall()
    assert sorted(map(tuple, run_owner_entities(spark, base).collect()), key=str) == plain_owners(rows)


def test_chains_of_ids_and_spellings_end_in_one_owner(spark):
    # Names made up for the test.
    rows = [(k, k // 2, f"Studio {(k + 1) // 2}") for k in range(60)]
    rows += [(100, None, " studio\u00a0 7 "), (101, 900, "\u2003"), (102, None, "  "), (103, None, None), (104, 901, "Cafe\u0301 Film"), (105, 902, "CAFÉ  FILM"), (106, None, "Solo"), (106, None, "Solo")]
    found = owner_entities(spark, spark.createDataFrame(rows, "request_id long, owner_id long, owner_name string"))
    found = sorted(map(tuple, found.collect()), key=str)
    assert found == plain_owners(rows) and len(found) == 4


def test_components(spark):
    links = [(k, k + 1) for k in range(0, 99)] + [(500, k) for k in range(501, 900)] + [(7, 7), (950, 950), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long").repartition(4)).collect()}
    assert found == {k: 0 for k in range(100)} | {k: 500 for k in range(500, 900)} | {950: 950}
    assert connected_components(spark, spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_domain_pairs_match_plain_count(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(run_cotargeted_domains(spark, base), duck(base), COTARGETED_DOMAINS_SQL)


def test_large_requests_are_cut_into_blocks(spark):
    rows = [(r, f"d{k}.example") for r in range(5) for k in range(r, 60)] + [(r, f"x{r % 7}.example") for r in range(5, 60)]
    frame = spark.createDataFrame(rows, "request_id long, domain string")
    whole, cut = (sorted(map(tuple, cotargeted_domains(spark, frame, block_domains=n).collect())) for n in (1000, 7))
    assert whole == cut and len(whole) == 58 * 57 // 2
