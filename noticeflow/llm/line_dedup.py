"""Remove lines that many documents share, such as menus, banners and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm.names import keeps_other_columns
from noticeflow.llm.storage import written
from noticeflow.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What shared_lines_report returns, as DuckDB SQL over the documents table.
SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """The line as it is compared: without outer white space, A-Z in lower case."""
    bare = F.trim(line, F.lit(WHITE_SPACE))
    # lower() is much faster than translate() but also changes letters beyond A-Z.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


@keeps_other_columns("doc_id", "text", added=("n_lines", "n_dropped"))
def drop_shared_lines(spark: SparkSession, docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without outer white space and with A-Z in lower case;
    those of fewer than ``min_chars`` characters always stay.  A shared line
    stays in the document with the largest ``doc_id`` that holds it, so its
    content isn't lost.  The other lines keep their order and wording.

    ``text`` holds the remaining lines; ``n_lines`` and ``n_dropped`` count the
    lines before and those dropped.  All other columns stay; columns that
    already have these two names are replaced.  A null or empty text is one empty
    line and becomes an empty text.  Rows that share a ``doc_id`` count as one document,
    and rows without one keep all their lines.

    Only hashes travel: each document's distinct long lines are hashed where
    they are read, counted with partial sums, and the hashes of shared lines
    are joined back to positions.  Texts are moved once, to meet the positions
    to drop.
    """
    line = F.col("line")
    hashed = F.transform(
        _split(F.col("text")),
        lambda x, i: F.when(
            F.char_length(F.trim(x, F.lit(WHITE_SPACE))) >= min_chars,
            F.struct(i.alias("pos"), F.xxhash64(_key(x)).alias("h1"), F.xxhash64(F.lit(1), _key(x)).alias("h2")),
        ),
    )
    lines = docs.where("doc_id is not null").select("doc_id", F.explode(F.filter(hashed, lambda x: x.isNotNull())).alias("line"))
    lines = written(spark, lines.select("doc_id", line["pos"].alias("pos"), line["h1"].alias("h1"), line["h2"].alias("h2")), "lines")
    # Written first, so that the join deals both sides anew and can split a line that very many documents hold.
    shared = written(
        spark, lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs), "shared-lines")
    drops = (
        lines.join(shared, ["h1", "h2"]).where("doc_id <> keeper")
        .groupBy("doc_id").agg(F.collect_set("pos").alias("_drops"))
    )
    # Lines travel as an array, from which the kept positions are then taken in linear time.
    added = ("_lines", "_spread", "n_lines", "n_dropped")
    own = [c for c in docs.columns if c not in added]
    # Rows without an id match nothing; their texts spread them over the tasks.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    split = docs.select(*[F.col(f"`{c}`") for c in own if c != "text"], _split(F.col("text")).alias("_lines"), spread.alias("_spread"))
    drops = drops.select(F.col("doc_id").alias("_id"), F.xxhash64("doc_id").alias("_hash"), "_drops")
    joined = split.join(drops, (F.col("doc_id") == F.col("_id")) & (F.col("_spread") == F.col("_hash")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drops")
    kept = F.when(F.col("_drops").isNull(), F.col("_lines")).otherwise(F.transform(places, lambda i: F.get("_lines", i)))
    return joined.select(
        *[F.array_join(kept, "\n").alias(c) if c == "text" else F.col(f"`{c}`") for c in own],
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def run_shared_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, dropped lines, and a fingerprint of the remaining text."""
    cleaned = drop_shared_lines(spark, read_table(spark, folder, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
