"""Judge the quality of texts without labelled examples.

Simple labellers each look at one trait of a text and call it good or bad, or
abstain.  How far each can be trusted follows from how they agree over the whole
corpus.  Their joint verdicts then train a linear model that judges every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.linear import fit, probability, proportions
from noticeflow.llm.names import keeps_other_columns
from noticeflow.llm.storage import written
from noticeflow.llm.words import SPACED, Chunk, Words, chunks, mixed, split
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import read_table

DIMS = 4096
BLOCK_TEXTS = 512
GOOD, BAD, ABSTAINS = 0, 1, 2
NO_WORDS = -1  # the pattern of a text that nobody can judge

# What a byte says about its word.
LOWER, UPPER, DIGIT, MARK, SYMBOL, OTHER = 1, 2, 4, 8, 16, 32
_BYTES = np.full(256, OTHER, dtype=np.uint8)
_BYTES[:128] = SYMBOL
_BYTES[:33] = 0
_BYTES[[*b".,;:!?'\"()-"]] = MARK
_BYTES[ord("0") : ord("9") + 1] = DIGIT
_BYTES[ord("A") : ord("Z") + 1] = UPPER
_BYTES[ord("a") : ord("z") + 1] = LOWER

# Labeller: the trait it looks at, up to which value a text is good, and from which on it is bad.
LABELLERS = {
    "symbols": ("words with signs that prose doesn't use", 0.08, 0.25),
    "loose_signs": ("words that such a sign follows", 0.05, 0.2),
    "capitals": ("words in capitals", 0.15, 0.4),
    "repeats": ("words that repeat the one before", 0.05, 0.2),
    "separators": ("words without a letter or digit", 0.05, 0.2),
    "shouts": ("words that end in an exclamation mark", 0.08, 0.3),
    "few_words": ("different words missing from what a text of its length has", 0.75, 0.9),
}


class Traits(NamedTuple):
    """Shapes of a chunk's words, and the labellers' verdicts on its texts."""

    shapes: np.ndarray
    again: np.ndarray
    verdicts: np.ndarray


def traits(chunk: Chunk, words: Words) -> Traits:
    texts, n = words.texts(), len(words.hashes)
    totals = np.diff(words.first)
    shapes = np.bitwise_or.reduceat(_BYTES[chunk.data], words.starts) if n else np.zeros(0, dtype=np.uint8)
    final = chunk.data[words.ends - 1]
    again = np.zeros(n, dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (texts[1:] == texts[:-1])
    distinct = np.unique((words.hashes >> np.uint64(16)) | (texts.astype(np.uint64) << np.uint64(48)))
    distinct = np.bincount((distinct >> np.uint64(48)).astype(np.int64), minlength=len(totals))

    def share(which: np.ndarray) -> np.ndarray:
        return np.bincount(texts[which], minlength=len(totals)) / np.maximum(totals, 1)

    values = [
        share(shapes & SYMBOL > 0),
        share((_BYTES[final] == SYMBOL) & (words.ends - words.starts > 1)),
        share((shapes & (UPPER | LOWER) == UPPER) & (words.ends - words.starts > 2)),
        share(again),
        share(shapes & (LOWER | UPPER | DIGIT | OTHER) == 0),
        share(final == ord("!")),
        # Long texts repeat words anyway, so what counts is how many different ones a text of its length should have.
        1 - distinct / np.maximum(np.minimum(totals, 10 * np.sqrt(totals)), 1),
    ]
    verdicts = np.stack([
        np.where(value <= good, GOOD, np.where(value >= bad, BAD, ABSTAINS)) for value, (_, good, bad) in zip(values, LABELLERS.values())
    ], axis=1)
    return Traits(shapes, again, verdicts)


def _patterns(verdicts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.where(totals > 0, verdicts @ 3 ** np.arange(len(LABELLERS)), NO_WORDS)


def verdicts_of(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3


def agree(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over patterns of verdicts and how many texts have each.

    Returns each pattern's probability of being bad, and per class and labeller the
    probability of each verdict.  It starts from the guess that a text to which
    anybody objects is bad, as most texts raise no objection.
    """
    verdicts = verdicts_of(patterns)
    given = np.stack([verdicts == v for v in (GOOD, BAD, ABSTAINS)], axis=2)  # pattern, labeller, verdict
    bad = np.where((verdicts == BAD).any(axis=1), 0.9, 0.05)
    for _ in range(rounds):
        weights = np.stack([1 - bad, bad]) * counts
        chances = np.einsum("cp,plv->clv", weights, given) + 0.1
        chances /= chances.sum(axis=2, keepdims=True)
        priors = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        scores = np.log(priors)[:, None] + np.einsum("clv,plv->cp", np.log(chances), given)
        before, bad = bad, probability(scores[1] - scores[0])
        if np.abs(bad - before).max(initial=0) < 1e-9:
            break
    return bad, chances


def _features(chunk: Chunk, words: Words, found: Traits) -> np.ndarray:
    """Hashed words, and hashed shapes: the kinds of characters in a word, its last one, and whether it repeats."""
    texts = words.texts()
    shape = found.shapes.astype(np.uint64) | chunk.data[words.ends - 1].astype(np.uint64) << np.uint64(6) | found.again.astype(np.uint64) << np.uint64(14)
    buckets = np.concatenate([words.hashes, mixed(shape + np.uint64(1 << 40))]) >> np.uint64(52)
    return np.sqrt(proportions(buckets.astype(np.int64), np.concatenate([texts, texts]), len(words.first) - 1, DIMS))


def _judged(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, Chunk, Words, Traits]]:
    for first in range(0, len(batch), BLOCK_TEXTS):
        for chunk in chunks(batch["text"].slice(first, BLOCK_TEXTS)):
            words = split(chunk, SPACED)
            found = traits(chunk, words)
            yield first + chunk.first, first + chunk.last, _patterns(found.verdicts, np.diff(words.first)), chunk, words, found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, patterns, *_ in _judged(batch):
            values, counts = np.unique(patterns, return_counts=True)
            yield pa.record_batch({"pattern": values, "n": counts})


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, patterns, chunk, words, found in _judged(batch):
            x = _features(chunk, words, found)
            rows = [np.flatnonzero(row) for row in x]
            yield pa.record_batch({
                "pattern": patterns, "places": pa.array([r.astype(np.uint16).tobytes() for r in rows], pa.binary()),
                "values": pa.array([row[r].tobytes() for row, r in zip(x, rows)], pa.binary()),
            })


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    trust: dict[str, float]  # how often each labeller that doesn't abstain is right, as far as the others tell


def learn_quality(spark: SparkSession, docs: DataFrame, fit_docs: int = 5000) -> QualityModel:
    """A quality model of a corpus from its texts alone.

    Verdicts of all documents are counted by pattern, of which there are at most
    ``3 ** len(LABELLERS)``.  The linear model is fitted on about ``fit_docs`` texts drawn at random.
    """
    ship_package(spark)
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_count, "pattern long, n long").where(F.col("pattern") != NO_WORDS).groupBy("pattern").agg(F.sum("n").alias("n"))
    counted = counted.orderBy("pattern").toArrow()
    patterns, counts = counted["pattern"].to_numpy(), counted["n"].to_numpy()
    if not len(patterns):
        return QualityModel(np.zeros(DIMS, dtype=np.float32), 0.0, dict.fromkeys(LABELLERS, 0.5))
    bad, chances = agree(patterns, counts)
    drawn = texts.where(F.rand(0) < fit_docs / int(counts.sum()))
    rows = written(spark, drawn.mapInArrow(_examples, "pattern long, places binary, values binary"), "examples").where(F.col("pattern") != NO_WORDS).toArrow()
    x = np.zeros((len(rows), DIMS), dtype=np.float32)
    for row, places, values in zip(x, rows["places"], rows["values"]):
        row[np.frombuffer(places.as_buffer(), dtype=np.uint16)] = np.frombuffer(values.as_buffer(), dtype=np.float32)
    wanted = 1 - bad[np.minimum(np.searchsorted(patterns, rows["pattern"].to_numpy()), len(bad) - 1)]
    weights, bias = fit(x, lambda z: (probability(z) - wanted) / max(1, len(x)))
    prior = np.array([1 - bad, bad]) @ counts / counts.sum()
    right, wrong = prior @ chances[[0, 1], :, [GOOD, BAD]], prior @ chances[[0, 1], :, [BAD, GOOD]]
    return QualityModel(weights, bias, dict(zip(LABELLERS, (right / (right + wrong)).tolist())))


def _score(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, patterns, chunk, words, found in _judged(batch):
                rows = batch.slice(first, last - first)
                scores = probability(_features(chunk, words, found) @ model.weights + model.bias)
                columns = {name: rows[name] for name in rows.schema.names}
                yield pa.record_batch(columns | {"quality": pa.array(np.where(patterns == NO_WORDS, 0.0, scores).astype(np.float64))})

    return run


@keeps_other_columns("text", added=("quality",))
def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality``, the probability that a text is good, judged by all of it.

    A text that is null or has no words gets 0.  A column of ``docs`` that already
    has this name is replaced; all others stay.
    """
    ship_package(spark)
    marked = docs.drop("quality").withColumn("quality", F.lit(0.0))
    return marked.mapInArrow(_score(model), marked.schema)


def run_quality_report(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """The quality of every document of ``documents``, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = score_quality(spark, docs, learn_quality(spark, docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= threshold).alias("kept"))
