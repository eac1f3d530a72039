"""Word jobs against the reference SQL and their invariants."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from eventlens.operators import words
from eventlens.operators.scans import plan_chunks
from eventlens.plans import words as word_plans
from eventlens.plans import words_sql as W

PLANS = [
    (word_plans.tokens, W.TOKENS),
    (word_plans.word_totals, W.WORD_TOTALS),
    (word_plans.word_running_totals, W.WORD_RUNNING_TOTALS),
    (word_plans.frequent_words, W.FREQUENT_WORDS),
]


@pytest.mark.parametrize("plan, sql", PLANS, ids=[p.__name__ for p, _ in PLANS])
def test_plan_matches_reference_sql(spark, table_set, plan, sql):
    assert diff(plan(spark, table_set), duck(table_set), sql) == ""


def test_split_running_count(spark, data_root):
    base = f"{data_root}/odd"
    tokens = word_plans.tokens(spark, base).cache()
    split = words.word_running_count(tokens, plan_chunks(tokens, "seq", rows_per_chunk=300))
    assert diff(split, duck(base), W.WORD_RUNNING_TOTALS) == ""
    last = split.groupBy("word").agg(F.max("cnt").alias("cnt"))
    assert diff(last, duck(base), W.WORD_TOTALS) == ""
    tokens.unpersist()


def test_words_compare_exactly(spark):
    # Made-up lines: composed and decomposed e-acute, case and punctuation.
    lines = spark.createDataFrame(
        [(1, "café café Cafe"), (2, "cafe, cafe"), (3, "")], "seq bigint, line string")
    counts = {r.word: r.cnt for r in words.word_count(words.tokenize_words(lines)).collect()}
    assert counts == {"café": 1, "café": 1, "Cafe": 1, "cafe,": 1, "cafe": 1, "": 1}
    top = words.top_words(words.word_count(words.tokenize_words(lines)), n=2).orderBy("rnk").collect()
    assert [(r.word, r.rnk) for r in top] == [("", 1), ("Cafe", 2)]
