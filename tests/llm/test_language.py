"""Languages learned from small made-up corpora are told apart on texts not learned from."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from noticeflow.llm.language import learn_languages, predict_languages

SYLLABLES = {
    "en": "the th er ing and ion st wh ly ed", "de": "der ung ein sch keit ich ver ge ü ß", "fr": "le eau oi ment que è é aux tre on",
    "es": "el ción ar os ñ llo ado que mi ez", "ja": "の は を に が と で も した 日本",
}


def sentence(lang: str, rng: random.Random, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(8)
    rows = [(sentence(lang, rng, rng.randint(3, 60)), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "en"), ("", "de"), ("x", None)]
    return learn_languages(spark, spark.createDataFrame(rows, "text string, lang string"))


def test_new_texts_are_told_apart(spark, learned):
    rng = random.Random(9)
    rows = [(k, sentence(lang, rng, rng.choice([3, 20, 3000])), lang, 0) for k, lang in enumerate(list(SYLLABLES) * 30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = predict_languages(spark, frame, learned).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)


def test_texts_without_letters(spark, learned):
    frame = spark.createDataFrame([(1, None), (2, ""), (3, "12 $$ 、"), (4, "the wherly")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in predict_languages(spark, frame, learned).collect()}
    assert found == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True)}


def test_few_languages_or_none(spark):
    frame = spark.createDataFrame([("the and", "en"), ("der die", "en")], "text string, lang string")
    assert {r.lang_pred for r in predict_languages(spark, frame, learn_languages(spark, frame)).collect()} == {"en"}
    nothing = learn_languages(spark, frame.where(F.lit(False)))
    assert {r.lang_pred for r in predict_languages(spark, frame, nothing).collect()} == {"und"}
