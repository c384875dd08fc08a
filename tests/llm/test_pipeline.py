"""Each stage of the pipeline removes what it is for and leaves clean documents alone."""

from __future__ import annotations

import random

import corpus_pipeline
from noticeflow.llm.mixing import mix_sources


def made_up(rng: random.Random, n: int) -> str:
    """Invented prose."""
    return " ".join("".join(rng.choice(["la", "ther", "on", "mi", "est", "ing", "ou"]) for _ in range(rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_other_columns_pass_through_whatever_their_names(spark, tmp_path):
    rng = random.Random(19)
    names = ["_id", "_hash", "_drops", "Hits", "a.b", "Quality", "n_hit", "other_2", "_row", "group_id", "x`y"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    rows = [(k, made_up(rng, 60), "en", "s", 5, *[f"{n} of {k}" for n in names]) for k in range(60)]
    rows += [(100 + k, rows[k % 3][1], None, None, None, *[None] * len(names)) for k in range(6)] + [(k, None, "en", "s", 0, *names) for k in (200, 200)]
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for part, frame in ("all", spark.createDataFrame(rows, schema)), ("none", spark.createDataFrame([], schema)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, frame, str(tmp_path))
            assert result.columns[: len(frame.columns)] == frame.columns, name
            result.write.parquet(f"{tmp_path}/{part}/{name}")
            frame = spark.read.parquet(f"{tmp_path}/{part}/{name}")
        assert all(r[n] == f"{n} of {r.doc_id}" for r in frame.collect() for n in names) and (part == "none") == (frame.count() == 0)


def test_stages_take_out_what_they_should(spark, tmp_path):
    rng = random.Random(18)
    clean = {k: f"{made_up(rng, 60)}\n{made_up(rng, 60)}" for k in range(200)}
    shared, passage = made_up(rng, 15), made_up(rng, 25)
    docs = dict(clean)
    docs |= {300 + k: " | ".join(made_up(rng, 80).split()) for k in range(20)}  # junk
    docs |= {400 + k: f"{shared}\n{made_up(rng, 80)}" for k in range(6)}
    docs |= {500: clean[3], 501: clean[4] + " more"}
    docs |= {600: f"{made_up(rng, 50)}\n{passage}\n{made_up(rng, 50)}", 601: passage, 700: None}
    rows = [(k, text, "en", None if k % 3 == 0 else f"s{k % 3}", len(text or "")) for k, text in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, frame, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        frame = spark.read.parquet(f"{tmp_path}/{name}")
        assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in frame.collect()}
    assert set(docs) - set(left["quality"]) == {*range(300, 320), 700}
    assert set(left["shared lines"]) == set(left["quality"])
    assert [shared in left["shared lines"][400 + k] for k in range(6)] == [False] * 5 + [True]
    assert set(left["shared lines"]) - set(left["near-duplicates"]) == {500, 501}
    assert set(left["near-duplicates"]) - set(left["test passages"]) == {601}
    assert passage not in left["test passages"][600]
    assert all(left["test passages"][k] == text for k, text in clean.items())
    copies = {r.doc_id: r.copies for r in mix_sources(spark, frame).collect()}
    assert set(copies) == set(left["test passages"]) and set(copies.values()) == {0, 1, 2}
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns[:5] == frame.columns
    assert sorted((r.doc_id, r.text, r.copies) for r in mix.collect()) == sorted((k, left["test passages"][k], n) for k, n in copies.items() if n)
