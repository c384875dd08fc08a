"""Licences are recognised whole, wrapped or commented out, and nothing else is."""

from __future__ import annotations

import random
import re
import textwrap

from noticeflow.llm.licences import RULES, SENTENCES, recognise_licences


def found(spark, texts: list[str | None]) -> list[list[str]]:
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, licences string")
    return [r.licences for r in recognise_licences(frame).orderBy("doc_id").collect()]


def test_every_rule_is_found_however_it_is_laid_out(spark):
    texts = []
    for _, rule in RULES:
        plain = ". ".join(SENTENCES[name] for name in rule) + " and so on."
        texts += [f"A title\n{plain}\nMore text", "\n".join(f" * {line}" for line in textwrap.wrap(plain.upper(), 50))]
    assert found(spark, texts) == [[licence] for licence, _ in RULES for _ in range(2)]


def plain_search(text: str | None) -> list[str]:
    """Licences found word by word."""
    known = {tuple(re.findall("[a-z0-9]+", sentence.lower())): name for name, sentence in SENTENCES.items()}
    words, names, at = re.findall("[a-z0-9]+", (text or "").lower()), [], 0
    while at < len(words):
        size = max((len(k) for k in known if tuple(words[at : at + len(k)]) == k), default=0)
        names += [known[tuple(words[at : at + size])]] if size else []
        at += size or 1
    licences = []
    while names:
        licence, size = next(((licence, len(rule)) for licence, rule in RULES if names[: len(rule)] == rule), (None, 1))
        licences += [licence] if licence else []
        names = names[size:]
    return licences


def test_matches_plain_search(spark):
    rng = random.Random(9)
    sentences = list(SENTENCES.values())
    pieces = sentences + [s.rsplit(" ", 1)[0] for s in sentences] + ["License", "the software", "\n// ", "Other text.", "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: Other"]
    texts = [" ".join(rng.choice(pieces) + rng.choice(["", ".", "\n", " x"]) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    texts += [texts[0], "word " * 200_000 + sentences[0] + " word" * 200_000]
    assert found(spark, texts) == [plain_search(text) for text in texts]


def test_rules_are_read_in_order(spark):
    grant, source, binary, names = (SENTENCES[f"bsd-{k}"] for k in ("grant", "source", "binary", "names"))
    notice = SENTENCES["apache-2-notice"]
    texts = [
        f"{grant}: {source}. {binary}. {names} X may be used.", f"{grant}: {source}. Other words. {binary}.", f"{source}. {binary}.",
        f"{notice}. {notice}. {SENTENCES['cc-by-nc-4-notice']}.", f"{SENTENCES['apache-2-notice']}1", "A license to use this permission.", None, "",
    ]
    assert found(spark, texts) == [["BSD-3-Clause"], ["BSD-2-Clause"], [], ["Apache-2.0", "Apache-2.0", "CC-BY-NC-4.0"], [], [], [], []]


def test_sentences_without_a_licence_are_listed(spark):
    frame = spark.createDataFrame([(1, SENTENCES["mit-warranty"])], "doc_id long, text string")
    row = recognise_licences(frame).first()
    assert (row.licences, row.licence_sentences, row.unmatched_sentences) == ([], ["mit-warranty"], ["mit-warranty"])
    assert recognise_licences(frame.limit(0)).count() == 0


def test_reserved_rights_are_a_statement(spark):
    texts = ["A page.\nAll rights reserved.", f"Copyright A. All Rights Reserved.\n{SENTENCES['mit-notice']}.", "All rights were reserved."]
    assert found(spark, texts) == [["all-rights-reserved"], ["all-rights-reserved", "MIT"], []]
