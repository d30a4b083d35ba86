"""Stages of the corpus pipeline on small made-up corpora."""

from __future__ import annotations

import os
import random

import pytest

from corpus_pipeline import (
    STAGES,
    drop_benchmark_leaks,
    drop_near_duplicates,
    identify_language,
    remove_repeated_passages,
    run,
)


def test_documents_stay_where_no_language_is_given(spark):
    rows = [(1, "some words", None), (2, "ещё слова", None), (3, None, None), (4, " 12 ...", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {row.doc_id for row in identify_language(spark, docs, "").collect()} == {1, 2}


def test_only_characters_split_by_a_cut_are_dropped(spark):
    # corrupted text made up for the test; é and è share their first byte, é and ĩ their last
    shared = "".join(chr(200 + n % 40) + str(n) for n in range(90))
    rows = [(1, "clean \ufffd text"), (2, "one \ufffd" + "é" + shared + "è end"), (3, "two ĩ" + shared + "é end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: row.text for row in remove_repeated_passages(spark, docs, "").collect()}
    assert got == {1: "clean \ufffd text", 2: "one \ufffd end", 3: "two  end"}


def prose(rng: random.Random, words: int) -> str:
    """Made-up words."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def test_languages_keep_whole_rows(spark):
    rows = [(n, "some plain words", "en", 16) for n in range(9)] + [(9, None, "en", None), (10, "12", None, 2), (None, "words", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    kept = identify_language(spark, docs, "")
    assert kept.schema == docs.schema
    assert {tuple(r) for r in kept.collect()} == {*rows[:9], rows[11]}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    texts = [prose(rng, 60) for _ in range(4)]
    rows = [(5, texts[0]), (3, texts[0]), (9, texts[0].upper()), (4, texts[1]), (4, texts[1]), (6, texts[2]), (None, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in drop_near_duplicates(spark, docs.where("doc_id is not null"), "").collect())
    assert got == [(3, texts[0]), (4, texts[1]), (6, texts[2])]
    assert drop_near_duplicates(spark, docs, "").where("doc_id is null").count() == 2
    unique = docs.where("doc_id in (3, 5, 6)")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, unique, "").collect()) == [3, 6]


def test_leaked_documents_go(spark, workdir):
    rng = random.Random(2)
    items = [(n, prose(rng, 30)) for n in range(5)]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(workdir + "/benchmark.parquet")
    rows = [(n, prose(rng, 50) + " " + (items[n][1] if n < 3 else "") + " " + prose(rng, 50)) for n in range(8)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in drop_benchmark_leaks(spark, docs, workdir).collect()} == {None, 3, 4, 5, 6, 7}


def test_the_whole_run_packs_what_the_stages_keep(spark, data_root):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(folder + "/documents.parquet")
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.toArrow())
    packed = run(spark, folder).groupBy("doc_id").count()
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
