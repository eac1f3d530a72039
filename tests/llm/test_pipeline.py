"""Stages of the corpus pipeline on tables whose ids are missing or repeated."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string"


def _texts(n):
    r = random.Random(3)
    return [" ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(n)]


def test_one_row_stays_of_each_group_of_copies(spark):
    a, b, c, d, e = _texts(5)
    rows = [(None, a), (None, b), (None, b), (None, c), (4, c), (7, c), (5, d), (5, e), (5, e)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(None, a), (None, b), (4, c), (5, d), (5, e)}
    assert kept.count() == 5


def test_a_leak_takes_no_other_document_with_it(spark, tmp_path):
    a, b, c, leak = _texts(4)
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, a), (None, f"{b} {leak}"), (5, c), (5, leak), (6, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(None, a), (5, c), (6, None)}
