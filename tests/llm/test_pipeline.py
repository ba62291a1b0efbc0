"""The whole pipeline on odd tables: columns, nulls, copies and leaks."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, topic string, n_tokens int, probability string, `a.b` int, row int, language string"
OWN = ("own topic", -5, "own chance", 7, 8, "own language")


@pytest.fixture
def folder(scratch_dir):
    return scratch_dir


def written(spark, folder, rows, items):
    spark.createDataFrame([(*r, *OWN) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_rows_keep_their_columns_and_the_right_ones_go(spark, folder, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "KEPT_TOKENS", 1.0)
    rng = random.Random(6)
    # Made-up words of two languages; few texts declare one of them.
    syllables = {"en": ["the", "ing", "th", "wh", "ly", "sh"], "de": ["sch", "ung", "keit", "ß", "der", "ü"]}
    say = lambda x, n: " ".join("".join(rng.choices(syllables[x], k=rng.randrange(1, 4))) for _ in range(n))
    texts = [(i, say("de" if i % 4 == 0 else "en", rng.randrange(40, 90)), "de" if i in (0, 4, 8) else None if i % 4 == 0 else "en") for i in range(200)]
    item = say("en", 30)
    odd = [(300, texts[3][1], "en"), (301, texts[3][1], "en"), (302, f"{say('en', 20)} {item} {say('en', 20)}", "en"), (303, None, "en"), (304, "", None), (305, "12 ; 34", "de")]
    written(spark, folder, [(i, t, x, f"src{i % 3}" if i % 5 else None, len(t or "")) for i, t, x in texts + odd], [(1, item), (2, None)])
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in found} == set(range(200))
    assert {tuple(r[5:11]) for r in found} == {OWN}
    assert {r.doc_id: r.text for r in found} == {i: t for i, t, _ in texts}


def test_stages_return_the_columns_of_documents(spark, folder):
    written(spark, folder, [(i, f"some words of text {i} " * 9, "en", "x", 1) for i in range(30)], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name


def test_empty_tables(spark, folder):
    written(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
