"""Full-text search of archived notice pages.

The archive is read once, into a table of which page holds which word how often.  Searches read only that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.functions.headers import content_kind, content_type
from noticeflow.operators.decode import decode_payloads
from noticeflow.plans.frontier import latest_capture_per_url
from noticeflow.plans.volume import run_top_owners
from noticeflow.session import fresh_dir
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import WARC_RECORDS, read_table

# Letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"
# A word that nearly every page holds is joined in this many parts.
PARTS = 64
INDEX_SCHEMA = "word string, url string, length int, occurrences bigint"


def words(text: Column | str) -> Column:
    """The words of a text in lower case, in order and with repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def latest_page_texts(records: DataFrame) -> DataFrame:
    """``url, text`` of every page whose latest capture has status 200 and a text."""
    key = ["target_uri", "warc_file", "record_index"]
    latest = latest_capture_per_url(records).where("status = 200").select(F.col("url").alias("target_uri"), "warc_file", "record_index")
    pages = records.where("record_type = 'response' and http_status = 200").where(content_kind(content_type("http_headers")) == "text")
    # The payloads stay out of the search for the latest capture, and repeated rows give one page.
    kept = pages.select(*key, "http_headers", "payload").join(latest, key, "left_semi").dropDuplicates(key)
    return decode_payloads(kept).where("text is not null").select(F.col("target_uri").alias("url"), "text")


def write_word_index(spark: SparkSession, texts: DataFrame, index_dir: str) -> None:
    """Write which page holds which word how often, for ``texts`` (``url``, unique, and ``text``), to the new folder ``index_dir``.

    ``length`` is the number of words in the page.  Each page also has one row without a word, which stands for the page itself, so that pages can
    be counted from the index.  Rows are sorted by word, so a search skips most of the files.
    """
    split = texts.select("url", words("text").alias("words"))
    found = split.select("url", F.size("words").alias("length"), F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"))
    counted = found.groupBy("word", "url", "length").agg(F.count("*").alias("occurrences"))
    counted.select("word", "url", "length", "occurrences").repartitionByRange("word", "url").sortWithinPartitions("word", "url").write.parquet(index_dir)


def search(spark: SparkSession, index_dir: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best pages for each distinct text in ``queries`` (column ``query``): ``query, rank, url, score``.

    Pages are scored with BM25 (k1 = 1.2, b = 0.75) by the words that they share with the query, each word of the query once.  Equal scores are ranked by
    address.  Null queries, and pages without any of the words, give nothing.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(index_dir)
    pages = index.where("word is null").agg(F.count("*").alias("n"), F.avg("length").alias("length")).first()
    asked = queries.select("query").where("query is not null").distinct().select("query", F.explode(F.array_distinct(words("query"))).alias("word"))
    # Rows are dealt by word and address, and the few words asked for are repeated in every part.
    index = index.where("word is not null").withColumn("part", F.pmod(F.xxhash64("url"), F.lit(PARTS)).cast("int"))
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    held = index.join(asked.select("word").distinct().select("word", part), ["word", "part"], "left_semi").groupBy("word").agg(F.count("*").alias("holding"))
    rarity = F.log(1 + (pages.n - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weights = asked.join(held, "word").select("query", "word", rarity.alias("weight"), part)
    size = 0.25 + 0.75 * F.col("length") / (pages.length or 1.0)
    score = F.col("weight") * 2.2 * F.col("occurrences") / (F.col("occurrences") + 1.2 * size)
    scored = index.join(weights, ["word", "part"]).groupBy("query", "url").agg(F.round(F.sum(score), 9).alias("score"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "url"))
    return scored.withColumn("rank", best).where(F.col("rank") <= k).select("query", "rank", "url", "score")


def run_archive_search(spark: SparkSession, base: str) -> DataFrame:
    """The archived pages that best match the names of the most active copyright owners."""
    ship_package(spark)
    index_dir = fresh_dir(spark, "word-index")
    write_word_index(spark, latest_page_texts(read_table(spark, base, WARC_RECORDS)), index_dir)
    return search(spark, index_dir, run_top_owners(spark, base).select(F.col("owner_name").alias("query")))
