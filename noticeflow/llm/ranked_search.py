"""Rank all documents for each of many queries by the words they share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.llm.storage import written
from noticeflow.llm.words import ALPHANUMERIC, chunks, split
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import read_table

BLOCK_DOCS = 8192
BUNDLE_ITEMS = 500
# Up to which share of the documents a term may be found in to belong to each owner; the last one has all others.
OWNERS = (0.02, 0.2)
# Stands for a document itself among its terms: found in it as often as it has terms.
WHOLE = 0


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text by their hashes, with their counts; first of all :data:`WHOLE`."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            words = split(chunk, ALPHANUMERIC)
            texts, hashes = words.texts(), words.hashes.view(np.int64)
            order = np.lexsort((hashes, texts))
            texts, hashes = texts[order], hashes[order]
            starts = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1]))) if len(texts) else np.zeros(0, dtype=np.int64)
            counts, sizes = np.diff(np.append(starts, len(texts))), np.diff(words.first)
            filled = np.flatnonzero(sizes)
            at = np.concatenate([filled, texts[starts]])
            columns = {name: batch[name].slice(chunk.first, chunk.last - chunk.first).take(pa.array(at)) for name in batch.schema.names if name != "text"}
            yield pa.record_batch(columns | {
                "term": np.concatenate([np.full(len(filled), WHOLE), hashes[starts]]),
                "tf": np.concatenate([sizes[filled], counts]), "size": sizes[at]})


def _add(items: pa.Table, postings: pa.Table) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Add what an owner's terms contribute to the scores of a block's documents: per item, all scores and the documents.

    Documents are numbered by ``doc_id``, so that every owner gives them the same numbers.
    """
    term = postings["term"].to_numpy()
    docs = postings.filter(pa.array(term == WHOLE)).select(["doc", "doc_id"])
    docs = docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("doc", "ascending")], null_placement="at_start"))
    numbers = docs["doc"].to_numpy()
    order = np.argsort(numbers)
    by_term = np.argsort(term, kind="stable")
    term = term[by_term]
    at = order[np.searchsorted(numbers[order], postings["doc"].to_numpy()[by_term])]
    gain = postings["gain"].to_numpy()[by_term]
    for wanted, scored, so_far in zip(items["terms"], items["docs"], items["scores"]):
        scores, wanted = np.zeros(len(docs), dtype=np.int64), wanted.values.to_numpy()
        scores[scored.values.to_numpy()] = so_far.values.to_numpy()
        wanted = wanted[wanted != WHOLE]
        for a, b in zip(np.searchsorted(term, wanted), np.searchsorted(term, wanted, side="right")):
            scores[at[a:b]] += gain[a:b]  # a term has a document once
        yield scores, docs


def _pass_on(items: pa.Table, postings: pa.Table) -> pa.Table:
    """The same items with what their documents have scored so far."""
    scored, scores = [], []
    for found, _ in _add(items, postings):
        scored.append(np.flatnonzero(found).astype(np.int32))
        scores.append(found[scored[-1]])
    if not scored:
        return items
    first = np.append(0, np.cumsum([len(x) for x in scored])).astype(np.int32)
    for name, values in (("docs", scored), ("scores", scores)):
        items = items.set_column(items.schema.get_field_index(name), name, pa.ListArray.from_arrays(first, np.concatenate(values)))
    return items


def _finish(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def finish(items: pa.Table, postings: pa.Table) -> pa.Table:
        found = [pa.table({"item_id": items["item_id"].slice(0, 0), "doc_id": postings["doc_id"].slice(0, 0), "doc": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})]
        for k, (scores, docs) in enumerate(_add(items, postings)):
            best = np.flatnonzero(scores)
            best = best[np.argsort(-scores[best], kind="stable")[:most]]
            own = docs.take(pa.array(best))
            found.append(pa.table({
                "item_id": items["item_id"].take(pa.array(np.full(len(best), k))), "doc_id": own["doc_id"], "doc": own["doc"], "score": scores[best]}))
        return pa.concat_tables(found)

    return finish


def rank_documents(
    spark: SparkSession, docs: DataFrame, items: DataFrame, most: int = 50, owners: tuple[float, ...] = OWNERS,
    block_docs: int = BLOCK_DOCS, bundle_items: int = BUNDLE_ITEMS,
) -> DataFrame:
    """The ``most`` best documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  A term counts the more, the
    fewer documents have it, and the more often it occurs in a document for its length; how often an item
    repeats it doesn't matter.  Scores are whole numbers, so that they don't depend on the order of adding.
    Equal ones are ranked by ``doc_id``.  Documents that share no term with an item aren't ranked for it.

    Null and empty texts have no terms.  Documents without a ``doc_id`` are ranked before others of equal score; repeated rows
    are documents of their own.  Items with the same id, or none, make one item.  Other columns are ignored.
    Terms are told apart by 64-bit hashes.

    Terms have owners, by how many documents hold them.  Items travel in bundles from the owner of the rarest terms
    to that of the most frequent ones, once for each block of documents, and carry the scores so far.  Each owner adds what
    its terms contribute.  Few documents have a rare term, so little is carried; the last owner, whose terms nearly all documents
    have, passes on only the best.  A task holds one block's terms and one bundle, however large the tables are.
    """
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    text = F.col("text").cast("string").alias("text")
    asked = items.select("item_id", text).mapInArrow(_terms, f"item_id {item_type}, term long, tf long, size long")
    asked = written(spark, asked.groupBy("item_id").agg(F.collect_set("term").alias("terms")), "items")
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(max(1, -(-asked.count() // bundle_items))))
    asked = asked.withColumn("bundle", bundle)
    wanted = written(spark, asked.select("bundle", F.explode("terms").alias("term")).distinct(), "item-terms")

    numbered = docs.select("doc_id", text).withColumn("doc", F.monotonically_increasing_id())
    postings = numbered.mapInArrow(_terms, f"doc_id {id_type}, doc long, term long, tf long, size long")
    postings = written(spark, postings.join(wanted.select("term").distinct(), "term", "left_semi"), "postings")
    counts = written(spark, postings.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("n")), "term-counts")
    whole = counts.where(F.col("term") == WHOLE).first()
    n_docs, n_terms = (whole.df, whole.n) if whole else (0, 1)

    df = F.col("df")
    owner = sum(((df > share * n_docs).cast("int") for share in owners), F.lit(0))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * df + 1)))
    weighted = written(spark, counts.join(wanted, "term").select("bundle", "term", owner.alias("owner"), weight.alias("weight")), "weights")
    blocks = max(1, -(-n_docs // block_docs))
    gains = postings.join(weighted, "term").select(
        "bundle", F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block"), "owner", "doc_id", "doc", "term",
        F.expr(f"weight * ((1000000000 * tf) div (1000 * tf + 20 * (50 + (50 * size * {n_docs}L) div {n_terms}L)))").alias("gain"))

    carried = asked.select(
        "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "item_id", "terms",
        F.array().cast("array<int>").alias("docs"), F.array().cast("array<long>").alias("scores"))
    for k in range(len(owners) + 1):
        # Every owner needs the list of the block's documents, to number them.
        own = gains.where((F.col("owner") == k) | (F.col("term") == WHOLE)).drop("owner").groupBy("bundle", "block")
        meeting = carried.groupBy("bundle", "block").cogroup(own)
        if k < len(owners):
            carried = meeting.applyInArrow(_pass_on, carried.schema)
    found = meeting.applyInArrow(_finish(most), f"item_id {item_type}, doc_id {id_type}, doc long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of ``documents`` that best match each item of ``benchmark``."""
    return rank_documents(spark, read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark", ["item_id", "text"]))
