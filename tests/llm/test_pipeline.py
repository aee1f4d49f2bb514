"""Stages from documents to sequences on odd rows: null and shared ids, repeated rows, clashing names. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, _doc string, row string, shared string"
WORDS = [f"{a}{b}" for a in "bcdfglmn" for b in ("a", "eta", "o", "ilu", "ü")]


def some_words(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, None, len(text or ""), "clash", "clash", "clash") for i, text in rows], SCHEMA).repartition(3)


def kept(found, docs):
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_one_row_of_each_kind_stays(spark):
    a, b, c, d, e = (some_words(100, seed) for seed in range(5))
    docs = documents(spark, [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (None, f"{c} end"), (5, d), (5, e), (7, e), (None, None), (8, "")])
    found = kept(corpus_pipeline.keep_one_of_each_kind(spark, docs, ""), docs)
    assert len(found) == 7
    assert {(1, a), (2, b), (5, d), (7, e), (None, None), (8, "")} <= set(found)
    assert {(None, c), (None, f"{c} end")} & set(found)


def test_passages_are_cut_from_rows_without_ids(spark):
    passage = some_words(70, 10)
    texts = [f"{some_words(30, seed)} {passage} {some_words(20, seed + 50)}" for seed in (11, 12, 13, 14)]
    docs = documents(spark, list(zip((3, None, 4, 4), texts, strict=True)))
    found = kept(corpus_pipeline.cut_repeated_passages(spark, docs, ""), docs)
    assert [text for _, text in found if passage in text] == [texts[0]]
    # a cut also takes equal words that happen to stand beside the passage
    assert len(found) == 4 and all(i == 3 or 46 <= len(text.split()) <= 50 for i, text in found)


def test_benchmark_items_are_found_in_rows_without_ids(spark, tmp_path):
    item = some_words(40, 20)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, some_words(80, 21)), (6, some_words(80, 22)), (None, None)]
    docs = documents(spark, [(None, f"{some_words(9, 23)} {item}"), (6, f"{item} {some_words(9, 24)}"), *clean])
    assert kept(corpus_pipeline.drop_benchmark_items(spark, docs, str(tmp_path)), docs) == sorted(clean, key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_of_each_kind, corpus_pipeline.cut_repeated_passages])
def test_empty_tables(spark, stage):
    docs = documents(spark, [])
    assert kept(stage(spark, docs, ""), docs) == []
