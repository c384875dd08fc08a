"""Tell the language of texts: first its family, then the language within it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.linear import fit, probability
from noticeflow.llm.names import keeps_other_columns
from noticeflow.llm.storage import written
from noticeflow.llm.words import Chunk, chunks
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import read_table

DIMS = 4096
ORDERS = (1, 2, 3)
BLOCK_TEXTS = 512
PIECE_BYTES = 1 << 20
UNKNOWN = "und"
# Languages by family.  One that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "sd", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("am", "ar", "he", "mt"),
    "malayic": ("id", "ms"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

# A-Z count as a-z; everything else in ASCII is a gap between words.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = ord(" ")
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


class Model(NamedTuple):
    """``plus`` and ``minus`` are the sides that a score above or below zero speaks for; a family has no other side."""

    plus: str
    minus: str | None
    weights: np.ndarray
    bias: float


class Learned(NamedTuple):
    """All languages that can be told apart, and the models that do so."""

    languages: list[str]
    models: list[Model]


def letter_features(chunk: Chunk) -> np.ndarray:
    """Square roots of the shares of runs of 1 to 3 bytes, one row per text: unit vectors, of every whole text."""
    n_texts = len(chunk.offsets) - 1
    total = np.zeros(n_texts * DIMS, dtype=np.int64)
    for start in range(0, len(chunk.data), PIECE_BYTES):
        data = _LETTERS[chunk.data[start : start + PIECE_BYTES + max(ORDERS) - 1]]
        places = np.arange(start, min(start + PIECE_BYTES, len(chunk.data)))
        texts = np.searchsorted(chunk.offsets, places, side="right") - 1
        left = chunk.offsets[1:][texts] - places
        for order in ORDERS:
            keep = np.flatnonzero(left >= order)
            code = np.full(len(keep), order, dtype=np.uint32)
            for k in range(order):
                code = code * np.uint32(257) + data[keep + k]
            buckets = (code * np.uint32(2654435761)) >> np.uint32(20)
            total += np.bincount(texts[keep] * DIMS + buckets, minlength=len(total))
    counts = total.reshape(n_texts, DIMS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    for first in range(0, len(texts), BLOCK_TEXTS):
        for chunk in chunks(texts.slice(first, BLOCK_TEXTS)):
            yield first + chunk.first, first + chunk.last, letter_features(chunk)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of whole texts, and of a short excerpt of each, so that a model learns to judge few words too."""
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        excerpts = []
        for text in texts:
            size = 12 + len(text) % 61
            start = max(0, len(text) // 2 - size)
            excerpts.append(text[start : start + size])
        for part in (texts, excerpts):
            for first, last, x in _blocks(pa.array(part, pa.binary())):
                yield pa.record_batch({"lang": batch["lang"].slice(first, last - first), "x": pa.array([row.tobytes() for row in x], pa.binary())})


def _fit(rows: pa.Table) -> pa.Table:
    """A linear support vector machine (squared hinge loss) in which both sides have the same weight."""
    rows = rows.sort_by([("side", "ascending"), ("x", "ascending")])
    x = np.stack([np.frombuffer(v.as_buffer(), dtype=np.float32) for v in rows["x"]])
    side = rows["side"].to_numpy()
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    weights, bias = fit(x, lambda z: -2 * side * share * np.maximum(0, 1 - side * z))
    return pa.table({"plus": rows["plus"][:1], "minus": rows["minus"][:1], "weights": pa.array([weights.tobytes()], pa.binary()), "bias": [bias]})


def learn_languages(spark: SparkSession, labelled: DataFrame, fit_docs: int = 500) -> Learned:
    """Models from ``labelled(text, lang)``, fitted on about ``fit_docs`` texts of every language, drawn at random.

    One model per family tells it from all others; one per pair of languages of
    a family tells these two apart.  Each is fitted in a task of its own.
    """
    ship_package(spark)
    labelled = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return Learned([], [])
    families = {language: FAMILY_OF.get(language, language) for language in sorted(counts)}
    sides = [(language, family, None, 1 if own == family else -1) for language, own in families.items() for family in sorted(set(families.values()))]
    for plus, minus in combinations(families, 2):
        if families[plus] == families[minus]:
            sides += [(plus, plus, minus, 1), (minus, plus, minus, -1)]
    shares = spark.createDataFrame([(language, fit_docs / n) for language, n in counts.items()], "lang string, share double")
    drawn = labelled.withColumn("draw", F.rand(0)).join(shares, "lang").where("draw < share").select("text", "lang")
    examples = written(spark, drawn.mapInArrow(_examples, "lang string, x binary"), "examples")
    dealt = examples.join(spark.createDataFrame(sides, "lang string, plus string, minus string, side int"), "lang")
    fitted = dealt.drop("lang").groupBy("plus", "minus").applyInArrow(_fit, "plus string, minus string, weights binary, bias double")
    models = [Model(r.plus, r.minus, np.frombuffer(r.weights, dtype=np.float32), r.bias) for r in fitted.collect()]
    return Learned(list(families), models)


def decide(x: np.ndarray, learned: Learned) -> tuple[np.ndarray, np.ndarray]:
    """The language of each row, as its index, and how sure the models are of it."""
    languages, models = learned
    scores = x @ np.stack([m.weights for m in models], axis=1) + np.array([m.bias for m in models])
    at = {(m.plus, m.minus): k for k, m in enumerate(models)}
    families = sorted({FAMILY_OF.get(language, language) for language in languages})
    by_family = scores[:, [at[f, None] for f in families]]
    family = by_family.argmax(axis=1)
    best, sure = np.zeros(len(x), dtype=np.int64), np.ones(len(x))
    if len(families) > 1:
        others = by_family.copy()
        others[np.arange(len(x)), family] = -np.inf
        sure = probability(2 * (by_family.max(axis=1) - others.max(axis=1)))
    for k, name in enumerate(families):
        rows = np.flatnonzero(family == k)
        own = [i for i, language in enumerate(languages) if FAMILY_OF.get(language, language) == name]
        wins = np.zeros((len(rows), len(own)))
        if len(own) > 1:
            for a, b in combinations(range(len(own)), 2):
                plus = probability(2 * scores[rows, at[languages[own[a]], languages[own[b]]]])
                # A win counts more than any margin, which only breaks ties.
                wins[:, a] += (plus >= 0.5) + plus / len(own)
                wins[:, b] += (plus < 0.5) + (1 - plus) / len(own)
            sure[rows] *= wins.max(axis=1) / ((len(own) - 1) * (1 + 1 / len(own)))
        best[rows] = np.array(own)[wins.argmax(axis=1)]
    return best, sure


def _predict(learned: Learned) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(learned.languages, dtype=object)
        for batch in batches:
            for first, last, x in _blocks(batch["text"]):
                rows = batch.slice(first, last - first)
                best, sure = decide(x, learned)
                lettered = rows["score"].to_numpy() > 0
                columns = {name: rows[name] for name in rows.schema.names}
                columns |= {"lang_pred": pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()), "score": pa.array(np.where(lettered, sure, 0.0))}
                yield pa.record_batch(columns)

    return run


@keeps_other_columns("text", added=("lang_pred", "score"))
def predict_languages(spark: SparkSession, docs: DataFrame, learned: Learned) -> DataFrame:
    """``docs`` with the language of each text: ``lang_pred``, and ``score``, from 0 to 1 for a sure one.

    Only ``text`` is looked at, all of it.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text if nothing was learned.  Columns of
    ``docs`` that already have these names are replaced; all others stay.
    """
    ship_package(spark)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).cast("double")
    marked = docs.drop("lang_pred", "score").withColumns({"lang_pred": F.lit(UNKNOWN), "score": lettered})
    if not learned.languages:
        return marked.withColumn("score", F.lit(0.0))
    return marked.mapInArrow(_predict(learned), marked.schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of ``documents``, learned from the documents that aren't held out."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"]).withColumn("held_out", held_out(F.col("doc_id")))
    learned = learn_languages(spark, docs.where("not held_out"))
    return predict_languages(spark, docs.select("doc_id", "text", "held_out"), learned).select("doc_id", "held_out", "lang_pred", "score")
