"""Approximate queries against exact counts, and the rise alert on the
arrival clock."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.operators import heavy_hitters, windowed
from eventlens.plans import behavior
from eventlens.plans import words as word_plans


@pytest.mark.parametrize("epsilon", [0.001, 0.2])
def test_approx_window_top_n_bounds(spark, table_set, epsilon):
    views = behavior.page_views(spark, table_set).repartition(3)
    approx = heavy_hitters.approx_window_top_n(views, epsilon=epsilon).collect()
    exact = {(r.window_end, r.item_id): r.cnt for r in windowed.sliding_window_count(views, ["item_id"]).collect()}
    per_window = {}
    for (end, item), c in exact.items():
        per_window.setdefault(end, []).append((c, item))
    listed = {}
    for r in approx:
        listed.setdefault(r.window_end, []).append(r)
    assert set(listed) == set(per_window)
    for end, rows in listed.items():
        n = sum(c for c, _ in per_window[end])
        bound = epsilon * n
        assert len(rows) == min(3, len(per_window[end]))
        assert sorted(r.rnk for r in rows) == list(range(1, len(rows) + 1))
        for r in rows:
            c = exact[(end, r.item_id)]
            assert c <= r.est <= c + bound
        lowest = min(exact[(end, r.item_id)] for r in rows)
        names = {r.item_id for r in rows}
        assert all(c - lowest <= bound for c, item in per_window[end] if item not in names)


@pytest.mark.parametrize("share, epsilon", [(0.001, 0.0001), (0.02, 0.01)])
def test_approx_frequent_words_bounds(spark, table_set, share, epsilon):
    tokens = word_plans.tokens(spark, table_set).repartition(4)
    got = {r.word: r.est for r in heavy_hitters.approx_frequent(tokens.select("word"), "word", "string",
                                                                share, epsilon).collect()}
    exact = {r.word: r.cnt for r in word_plans.word_totals(spark, table_set).collect()}
    total = sum(exact.values())
    for word, c in exact.items():
        if c >= share * total:
            assert word in got
        if c < (share - epsilon) * total:
            assert word not in got
    for word, est in got.items():
        assert exact[word] <= est <= exact[word] + epsilon * total
