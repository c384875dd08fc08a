"""Write a corpus as compressed files of token ids, and read back all documents or single ones."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.llm.grammar import Grammar, compress, expand
from noticeflow.llm.storage import written
from noticeflow.llm.words import chunks
from noticeflow.session import fresh_dir
from noticeflow.shipping import ship_package
from noticeflow.sources.tables import read_table
from noticeflow.sources.warc import filesystem

FILE_TOKENS = 1 << 21
CHUNK_BYTES = 4 << 20  # of text, encoded together
KNOWN_WORDS = 600_000  # whose ids a task remembers
ENCODED_AT_ONCE = 10_000  # texts or words, as each takes about a kilobyte until its ids are read
JOINED_WORDS = 500  # encoded as one text, which takes half the time of encoding each alone
_EDGE_SPACE = r"^$|^[\s\x0b\x1c-\x1f\x{85}\p{Z}]|[\s\x0b\x1c-\x1f\x{85}\p{Z}]$"
# A space inside a run of white space, or after one at the end of a text, isn't where a token starts.
_UNSAFE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
# A token ends between a letter or digit and these marks.  An apostrophe isn't one of them, as it may open a token like 's.
_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
_ENDS_IN_LETTER = r"[0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]$"

# A file starts with these numbers, each a 64-bit integer, followed by the arrays they describe, all little-endian:
# rules (two 32-bit symbols each), lengths of their expansions, ids of the documents with one, the place in the sequence
# of symbols where each document starts and how many ids of that symbol belong to the one before it (both closed by
# those of the end), and the symbols.
HEADER = ("magic", "base", "symbol_bytes", "n_rules", "n_docs", "n_docs_without_id", "n_symbols")
MAGIC = 0x31524750  # "PGR1"


def _listed(values: pa.Array) -> list:
    """The same as ``to_pylist``, in a tenth of its time."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _runs(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one after another."""
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    at += np.arange(len(at))
    return flat[at]


class Encoder:
    """Turns texts into ids as the tokenizer does, but encodes a word that occurs again only once."""

    def __init__(self, tokenizer: str, end: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_str(tokenizer), end
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.size = max(end + 1, self.tokenizer.get_vocab_size())
        told = json.loads(tokenizer)
        split = told.get("pre_tokenizer") or {}
        # Only then does a token start at every single space, so that words can be encoded one by one.
        self.by_word = told.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        self.opens_word = np.zeros(self.size, dtype=bool)
        self.opens_word[[k for token, k in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True  # how the vocabulary writes a space
        # Words encoded so far; word k has ``sizes[k]`` ids from ``starts[k]`` on, and ``again[k]`` tells whether it was wanted later, too.
        self.known: dict[str, int] = {}
        self.sizes, self.starts, self.flat = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint32)
        self.again = np.zeros(0, dtype=bool)

    def _forget(self) -> None:
        """Keep only words that came again, or none if that would free too little."""
        kept = np.flatnonzero(self.again)
        kept = kept if len(kept) <= KNOWN_WORDS // 2 else kept[:0]
        words, sizes = list(self.known), self.sizes[kept]
        self.known = {words[k]: place for place, k in enumerate(kept.tolist())}
        self.flat = _runs(self.flat, self.starts[kept], sizes)
        self.sizes, self.starts, self.again = sizes, np.cumsum(sizes) - sizes, np.zeros(len(kept), dtype=bool)

    def _encode(self, texts: list[str]) -> Iterator[list[int]]:
        for k in range(0, len(texts), ENCODED_AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(texts[k : k + ENCODED_AT_ONCE], add_special_tokens=False):
                yield found.ids

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each of ``words``, all different, is among the known ones; new ones are added."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = [w for w in words if w not in self.known]
        # Words with white space at an edge are encoded alone, as it would join the space between words.
        alone = pc.match_substring_regex(pa.array(new, pa.string()), _EDGE_SPACE).to_numpy(zero_copy_only=False).tolist()
        new = [w for w, x in zip(new, alone) if not x] + [w for w, x in zip(new, alone) if x]
        joined = len(new) - sum(alone)
        ids = [np.array(x, dtype=np.uint32) for x in self._encode([" " + " ".join(new[k : min(joined, k + JOINED_WORDS)]) for k in range(0, joined, JOINED_WORDS)])]
        ids = np.concatenate([np.zeros(0, dtype=np.uint32), *ids])
        sizes = np.diff(np.append(np.flatnonzero(self.opens_word[ids]), len(ids)))
        rest = [np.array(x, dtype=np.uint32) for x in self._encode([" " + w for w in new[joined:]])]
        ids, sizes = np.concatenate([ids, *rest]), np.append(sizes, [len(x) for x in rest]).astype(np.int64)
        self.starts = np.append(self.starts, len(self.flat) + np.cumsum(sizes) - sizes)
        self.sizes, self.flat = np.append(self.sizes, sizes), np.append(self.flat, ids)
        before = len(self.known)
        self.known.update(zip(new, range(before, before + len(new))))
        at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        self.again = np.append(self.again, np.zeros(len(new), dtype=bool))
        self.again[at[at < before]] = True
        return at

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words``, all different, one after another, and how many each has.

        Marks at the end of a word are encoded apart from it, so that it is the same word before a comma, a full stop or a space.
        """
        stems = pc.utf8_rtrim(words, characters=_MARKS)
        cut = pc.and_(pc.not_equal(stems, words), pc.match_substring_regex(stems, _ENDS_IN_LETTER))
        marks = pa.array([word[n:] for word, n in zip(_listed(words.filter(cut)), _listed(pc.utf8_length(stems.filter(cut))))], pa.string()).dictionary_encode()
        stems = pc.if_else(cut, stems, words).dictionary_encode()
        at = self._places(_listed(stems.dictionary))[stems.indices.to_numpy()]
        of_stem, of_stems = self.sizes[at], _runs(self.flat, self.starts[at], self.sizes[at])
        ids = [np.array(x, dtype=np.uint32) for x in self._encode(marks.dictionary.to_pylist())]
        of_mark = np.array([len(x) for x in ids], dtype=np.int64)
        # Each word has two runs of ids, of which the second is empty if no marks were cut off.
        starts, sizes = np.zeros((2, len(words), 2), dtype=np.int64)
        starts[:, 0], sizes[:, 0] = np.cumsum(of_stem) - of_stem, of_stem
        cut, mark = cut.to_numpy(zero_copy_only=False), marks.indices.to_numpy()
        starts[cut, 1], sizes[cut, 1] = (len(of_stems) + np.cumsum(of_mark) - of_mark)[mark], of_mark[mark]
        return _runs(np.concatenate([of_stems, *ids]), starts.ravel(), sizes.ravel()), sizes.sum(axis=1)

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, closed by the end id."""
        texts = texts.cast(pa.large_string())
        whole = np.ones(len(texts), dtype=bool) if not self.by_word else pc.match_substring_regex(texts, _UNSAFE_SPACE).to_numpy(zero_copy_only=False)
        found: list[np.ndarray] = [np.zeros(0)] * len(texts)
        for k, ids in zip(np.flatnonzero(whole), self._encode(texts.filter(pa.array(whole)).to_pylist())):
            found[k] = np.array([*ids, self.end], dtype=np.uint32)
        if whole.all():
            return found
        closing = np.array([self.end], dtype=np.uint32)
        parts = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        first, words = parts.offsets.to_numpy(), parts.flatten().dictionary_encode()
        first = first - first[0]
        opening = self._encode(parts.flatten().take(pa.array(first[:-1])).to_pylist())
        ids_of_words, sizes = self._words(words.dictionary)
        at = words.indices.to_numpy()
        n = sizes[at]
        ends = np.append(0, np.cumsum(n))
        flat = _runs(ids_of_words, (np.cumsum(sizes) - sizes)[at], n)
        # The first part of a text has no space before it.
        for k, ids, a, b in zip(np.flatnonzero(~whole), opening, ends[first[:-1] + 1].tolist(), ends[first[1:]].tolist()):
            found[k] = np.concatenate([np.array(ids, dtype=np.uint32), flat[a:b], closing])
        return found


_encoders: dict[tuple[int, int], Encoder] = {}


def _encoder(tokenizer: str, end: int) -> Encoder:
    """The encoder of a Python worker, which keeps the words it knows from task to task."""
    key = (hash(tokenizer), end)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer, end)
    return _encoders[key]


def file_bytes(doc_ids: list[int | None], documents: list[np.ndarray], base: int) -> bytes:
    """The content of a file of ``documents``, arrays of ids below ``base``; those without a ``doc_id`` come first."""
    grammar = compress(np.concatenate(documents), base)
    ends = np.append(0, np.cumsum(grammar.sizes()))
    starts = np.append(0, np.cumsum([len(ids) for ids in documents]))
    place = np.searchsorted(ends, starts, side="right") - 1
    with_id = [x for x in doc_ids if x is not None]
    header = (MAGIC, base, grammar.symbols.itemsize, len(grammar.rules), len(documents), len(documents) - len(with_id), len(grammar.symbols))
    parts = (
        (header, "<i8"), (grammar.rules, "<u4"), (grammar.lengths, "<u4"), (with_id, "<i8"), (place, "<i8"), (starts - ends[place], "<u4"),
        (grammar.symbols, f"<u{grammar.symbols.itemsize}"))
    return b"".join(np.asarray(values, dtype=kind).tobytes() for values, kind in parts)


class TokenFile:
    """A file of token ids: ``doc_ids`` in order, and the ids of any run of documents without reading the rest."""

    def __init__(self, path: str) -> None:
        files, where = filesystem(path)
        self.source = files.open_input_file(where)
        told = dict(zip(HEADER, np.frombuffer(self.source.read_at(8 * len(HEADER), 0), dtype="<i8").tolist()))
        if told["magic"] != MAGIC:
            raise ValueError(f"{path} is no file of compressed token ids")
        self.base, self.symbol_bytes, self.at = told["base"], told["symbol_bytes"], 8 * len(HEADER)
        n_rules, n_docs, without = told["n_rules"], told["n_docs"], told["n_docs_without_id"]
        self.rules = self._next(2 * n_rules, "<u4").reshape(-1, 2)
        self.lengths = self._next(n_rules, "<u4").astype(np.int64)
        self.doc_ids = [None] * without + self._next(n_docs - without, "<i8").tolist()
        self.place, self.skipped = self._next(n_docs + 1, "<i8"), self._next(n_docs + 1, "<u4").astype(np.int64)

    def _next(self, n: int, kind: str) -> np.ndarray:
        size = n * np.dtype(kind).itemsize
        self.at += size
        return np.frombuffer(self.source.read_at(size, self.at - size), dtype=kind)

    def ids(self, first: int, last: int) -> list[np.ndarray]:
        """The ids of documents ``first`` to ``last`` (exclusive)."""
        a, b = int(self.place[first]), int(self.place[last]) + (self.skipped[last] > 0)
        symbols = np.frombuffer(self.source.read_at((b - a) * self.symbol_bytes, self.at + a * self.symbol_bytes), dtype=f"<u{self.symbol_bytes}")
        grammar = Grammar(self.base, symbols, self.rules, self.lengths)
        ends = np.append(0, np.cumsum(grammar.sizes()))
        edges = ends[self.place[first : last + 1] - a] + self.skipped[first : last + 1]
        ids = expand(grammar)
        return [ids[x:y] for x, y in zip(edges[:-1], edges[1:])]

    def close(self) -> None:
        self.source.close()


def _write(tokenizer: str, end: int, folder: str, file_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyspark import TaskContext

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        encoder, number, ids, documents, size = _encoder(tokenizer, end), 0, [], [], 0
        files, where = filesystem(folder)
        files.create_dir(where)

        def close() -> pa.RecordBatch:
            # A repeated task writes anew, and only the files of the one that counts are listed.
            name = uuid.uuid4().hex
            with files.open_output_stream(f"{where}/{name}") as out:
                out.write(file_bytes(ids, documents, encoder.size))
            return pa.record_batch({
                "part": pa.array([TaskContext.get().partitionId()], pa.int64()), "number": pa.array([number], pa.int64()),
                "path": [f"{folder}/{name}"], "n_docs": pa.array([len(ids)], pa.int64()), "n_tokens": pa.array([size], pa.int64())})

        for batch in batches:
            for chunk in chunks(batch["text"], CHUNK_BYTES):
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                for doc_id, found in zip(rows["doc_id"].to_pylist(), encoder.texts(rows["text"])):
                    ids.append(doc_id)
                    documents.append(found)
                    size += len(found)
                    if size >= file_tokens:
                        yield close()
                        number, ids, documents, size = number + 1, [], [], 0
        if ids:
            yield close()

    return run


def write_token_files(
    spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, end: int = 0, file_tokens: int = FILE_TOKENS
) -> DataFrame:
    """Write the texts of ``docs(doc_id, text)`` as files of token ids in ``folder``, in order of ``doc_id``.

    ``tokenizer`` is the content of a tokenizer's JSON file.  Every text is encoded whole, a null one as the empty text,
    and closed by the id ``end``.  A file takes about ``file_tokens`` ids, or one document if it is longer, and is compressed by a
    grammar of its own (see :mod:`noticeflow.llm.grammar`).  Rows without a ``doc_id`` come first; rows with the same one are
    documents of their own, in order of their texts' hashes.  Other columns are ignored.

    Returns the files: ``part`` and ``number`` give their order, then ``path, n_docs, n_tokens``.  Without rows there are none.
    """
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keys = ("doc_id", F.xxhash64("text"))
    ordered = docs.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return written(
        spark, ordered.mapInArrow(_write(tokenizer, end, folder, file_tokens), "part long, number long, path string, n_docs long, n_tokens long"), "token-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            file = TokenFile(path)
            n = len(file.doc_ids)
            # A few documents at a time, so that a task never holds a whole file's ids twice.
            for k in range(0, n, 1000):
                found = file.ids(k, min(n, k + 1000))
                sizes = np.array([len(ids) for ids in found], dtype=np.int64)
                yield pa.record_batch({
                    "doc_id": pa.array(file.doc_ids[k : k + 1000], pa.int64()), "start": pa.array(start + np.cumsum(sizes) - sizes),
                    "ids": pa.array([ids.astype("<u4").tobytes() for ids in found], pa.binary())})
                start += int(sizes.sum())
            file.close()


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every document of ``files``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are unsigned 32-bit integers, little-endian.  ``files`` is what :func:`write_token_files` returned.
    """
    ship_package(spark)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    # One row per task that wrote files.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before(Window.orderBy("part"))), zero).alias("earlier"))
    own = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("number"))), zero)
    placed = files.withColumn("own", own).join(parts, "part").select("path", (F.col("own") + F.col("earlier")).alias("start"))
    # A row is a file to read, so rows are dealt by number and not by their few bytes.
    n_tasks = max(1, min(files.count(), 100 * spark.sparkContext.defaultParallelism))
    return placed.repartition(n_tasks, "path").mapInArrow(_read, "doc_id long, start long, ids binary")


def run_token_archive(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token files and read them back: each document's place, size and checksum.

    ``tokenizer`` is a tokenizer's JSON file; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        told = source.read()
    files = write_token_files(spark, read_table(spark, folder, "documents", ["doc_id", "text"]), fresh_dir(spark, "tokens"), told)
    return read_token_files(spark, files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
