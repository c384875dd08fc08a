"""Turn a raw corpus into a training mix: keep good texts, once each, without test passages, in the shares wanted.

Each stage reads what the one before it wrote, so a lost executor or a stopped
run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.decontamination import remove_test_passages
from noticeflow.llm.line_dedup import drop_shared_lines
from noticeflow.llm.mixing import draw_mix
from noticeflow.llm.names import keeps_other_columns
from noticeflow.llm.near_dups import near_duplicates
from noticeflow.llm.quality import learn_quality, score_quality
from noticeflow.llm.storage import written
from noticeflow.sources.tables import read_table

MIN_QUALITY = 0.5
# What the stages know by name; all other columns pass through them untouched.
DOCUMENT_COLUMNS = ("doc_id", "text", "source", "n_chars")


@keeps_other_columns(*DOCUMENT_COLUMNS)
def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good; those without words go too."""
    return score_quality(spark, docs, learn_quality(spark, docs)).where(F.col("quality") >= MIN_QUALITY).select(docs.columns)


@keeps_other_columns(*DOCUMENT_COLUMNS)
def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents of which nothing else is left."""
    cleaned = drop_shared_lines(spark, docs).where("n_dropped = 0 or trim(text) <> ''")
    return _measured(cleaned.select(docs.columns))


@keeps_other_columns(*DOCUMENT_COLUMNS)
def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id, and repeated rows once."""
    copies = near_duplicates(spark, docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


@keeps_other_columns(*DOCUMENT_COLUMNS)
def passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the test items in ``benchmark`` out, and drop documents of which nothing else is left."""
    items = read_table(spark, sf_dir, "benchmark", ["item_id", "text"])
    cleaned = remove_test_passages(spark, docs, items).where("n_hit < n_words or n_words = 0")
    return _measured(cleaned.select(docs.columns))


def mix_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the training mix takes, each with how often it does: ``copies``."""
    return draw_mix(spark, docs)


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` for texts that may have changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", quality_stage),
    ("shared lines", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("test passages", passage_stage),
    ("source mix", mix_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``: the cleaned documents of the mix, each with its number of copies."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
