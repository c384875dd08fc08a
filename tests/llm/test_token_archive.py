"""Token files hold exactly the ids that the tokenizer gives, and single documents can be read alone."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from noticeflow.llm import grammar, token_archive
from noticeflow.llm.grammar import compress, expand
from noticeflow.llm.token_archive import Encoder, TokenFile, read_token_files, write_token_files
from noticeflow.session import fresh_dir

ODD_TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n\n b", "a\t b", "a  b", "a 　 b", "x  ", "x \n", "\n x", "it's  'll do", "<|endoftext|> a",
    "tab\tend \x0b", "é été  \x85 z", "!!! 12 34", "a \x1c b", "日本語 テスト 。", "🎉 🎉", "word " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer_text():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no vocabulary files")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as source:
        return source.read()


@pytest.fixture(scope="module")
def plain(tokenizer_text):
    tokenizer = Tokenizer.from_str(tokenizer_text)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("ids", [[], [5], [1, 1, 1, 1, 1, 1, 1], [1, 2] * 5000, list(range(50)) * 40])
@pytest.mark.parametrize("base", [60, 50_257, 200_000])
def test_grammar_round_trip(ids, base):
    grammar = compress(np.array(ids, dtype=np.uint32), base)
    assert expand(grammar).tolist() == ids
    assert grammar.sizes().sum() == len(ids) and (len(ids) < 100 or len(grammar.symbols) < len(ids) / 4)


def test_words_are_encoded_as_in_whole_texts(tokenizer_text, plain):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(["a", "b ", " ", "\n", "\t", "'s", "é", "1", ".", " ", "\u0085"]) for _ in range(12)) for _ in range(5000)]
    encoder = Encoder(tokenizer_text, 0)
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.texts(pa.array(texts))] == [plain(text) for text in texts]


def test_marks_at_the_end_of_a_word_are_encoded_apart(tokenizer_text, plain):
    encoder = Encoder(tokenizer_text, 0)
    text = "The river, the river. a river! (river) river?! river"
    assert encoder.texts(pa.array([text]))[0].tolist() == plain(text)
    assert [word for word in encoder.known if word.startswith("river")] == ["river"]


def test_marks_next_to_other_characters_are_encoded_as_in_whole_texts(tokenizer_text, plain):
    rng = random.Random(8)
    # Texts made up for the test.
    pieces = ["a", "Str", "ß", "é", "×", "日", "。", "\u0301", "7", "²", "'", "'s", "'ll", ",", ".", "!", "...", "--", "(", ")", "\n", "\n\n", "\u00a0", " ", " ", " "]
    texts = ["".join(rng.choice(pieces) for _ in range(14)) for _ in range(20_000)]
    assert [ids.tolist() for ids in Encoder(tokenizer_text, 0).texts(pa.array(texts))] == [plain(text) for text in texts]


def test_files_read_back_in_order(spark, tokenizer_text, plain):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, None] + [" ".join(rng.choice("The river ran down to the sea".split()) for _ in range(rng.randint(0, 60))) for _ in range(700)]
    docs = [(3 * k, text, "x") for k, text in enumerate(texts)] + [(6, "a second text", "x"), (6, "a second text", "x"), (None, "no id", "x")]
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string, ids string").repartition(5)
    files = write_token_files(spark, frame, fresh_dir(spark, "tokens"), tokenizer_text, file_tokens=900)
    assert files.count() > 10 and files.agg({"n_docs": "sum"}).first()[0] == len(docs)
    rows = read_token_files(spark, files).orderBy("start").collect()
    start = 0
    for row in rows:
        assert row.start == start
        start += len(row.ids) // 4
    assert [r.doc_id for r in rows] == sorted((d[0] for d in docs), key=lambda x: (x is not None, x))
    crc = lambda ids: zlib.crc32(np.array(ids, dtype="<u4").tobytes())
    assert sorted((r.doc_id or -1, zlib.crc32(r.ids)) for r in rows) == sorted((d[0] or -1, crc(plain(d[1]))) for d in docs)

    file = TokenFile(files.orderBy("part", "number").first().path)
    every = file.ids(0, len(file.doc_ids))
    assert all(file.ids(k, k + 1)[0].tolist() == ids.tolist() for k, ids in enumerate(every))
    assert read_token_files(spark, write_token_files(spark, frame.limit(0), fresh_dir(spark, "tokens"), tokenizer_text)).count() == 0


def test_pairs_are_replaced_alike_with_and_without_a_table(monkeypatch):
    ids = np.random.default_rng(19).zipf(1.5, 50_000) % 300
    quick = compress(ids, 300)
    monkeypatch.setattr(grammar, "TABLE_SIZE", 0)
    slow = compress(ids, 300)
    assert len(quick.rules) > 100 and all(np.array_equal(a, b) for a, b in zip(quick, slow))
    assert np.array_equal(expand(quick), ids)


@pytest.mark.parametrize("base", [300, 50_257, 64_000])
def test_pairs_take_twice_the_room_of_a_symbol(monkeypatch, base):
    widths = set()
    replace = grammar._apply
    monkeypatch.setattr(grammar, "_apply", lambda symbols, pairs, first: widths.add((symbols.itemsize, pairs.itemsize)) or replace(symbols, pairs, first))
    ids = np.random.default_rng(5).zipf(1.5, 20_000) % base
    assert np.array_equal(expand(compress(ids, base)), ids)
    assert widths == {(4, 8) if base == 64_000 else (2, 4)}


def test_words_that_come_again_stay_known(tokenizer_text, plain, monkeypatch):
    monkeypatch.setattr(token_archive, "KNOWN_WORDS", 40)
    encoder = Encoder(tokenizer_text, 0)
    for k in range(30):
        text = "the river ran " + " ".join(f"w{k}x{j}" for j in range(9))
        assert encoder.texts(pa.array([text]))[0].tolist() == plain(text)
        assert len(encoder.known) <= 40 and (not k or "river" in encoder.known)
