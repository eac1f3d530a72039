"""The conversion funnel, approximate visitors, and readings beside a reference sensor."""

import math
import random
import re

import pytest
from compare import diff, duck, rows_of_spark

from eventlens.operators import funnel, scans
from eventlens.operators.comparison import compare_with_reference
from eventlens.operators.visits import purchase_attribution
from eventlens.plans import behavior, behavior_sql


def test_funnel_matches_reference_sql(spark, table_set):
    assert diff(behavior.conversion_funnel(spark, table_set), duck(table_set), behavior_sql.CONVERSION_FUNNEL) == ""


@pytest.mark.parametrize("stretches", [1, 7])
def test_funnel_matches_a_plain_loop_however_it_is_cut(spark, monkeypatch, stretches):
    random.seed(stretches)
    rows = [(u, random.randrange(12), random.choice(["pv", "cart", "buy", "fav"])) for u in range(60) for _ in range(u % 9)]
    rows += [(99, t, b) for t, b in ((5, "buy"), (10, "pv"), (20, "buy"), (30, "cart"), (30, "buy"))]
    expected = {}
    for user in {r[0] for r in rows}:
        steps, at = 0, None
        for ts, step in sorted((t, ("pv", "cart", "buy").index(b)) for u, t, b in rows if u == user and b != "fav"):
            if step == steps:
                steps, at = steps + 1, ts
        if steps:
            expected[user] = steps, at
    plan = scans.plan_chunks
    monkeypatch.setattr(funnel, "plan_chunks", lambda df, column: plan(df, column, min_chunks=stretches))
    found = funnel.conversion_funnel(spark.createDataFrame(rows, "user_id bigint, ts bigint, behavior string"))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected
    users = {r["step"]: r["users"] for r in funnel.users_per_step(found).collect()}
    assert users == {n: sum(s >= n for s, _ in expected.values()) for n in (1, 2, 3)}


def test_visitors_are_within_the_stated_error(spark, table_set):
    exact = dict(duck(table_set).execute(behavior_sql.UNIQUE_VISITORS).fetchall())
    found = {r["window_end"]: r["est"] for r in behavior.unique_visitors(spark, table_set).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[w] - n) <= math.ceil(n * 0.05) for w, n in exact.items())


def test_reference_readings_of_one_second(spark):
    rows = [(1, "r", 10, 1.0), (2, "a", 10, 5.0), (3, "r", 10, 2.0), (4, "a", 9, 5.0), (5, "r", 8, 0.5), (6, "a", 7, 5.0)]
    found = compare_with_reference(spark.createDataFrame(rows, "seq bigint, id string, ts bigint, tp double"), "r")
    assert {r["seq"]: (r["ref_ts"], r["ref_tp"], r["diff"]) for r in found.collect()} == {
        2: (10, 2.0, 3.0), 4: (8, 0.5, 4.5), 6: (None, None, None)}


def test_no_task_needs_all_events_of_a_user_and_item(spark):
    events = [(0, i, 7, 8, "pv", i) for i in range(100)] + [(0, 100, 7, 8, "buy", 50)]
    rows = spark.createDataFrame(events, "partition int, offset bigint, user_id bigint, item_id bigint, behavior string, ts bigint")
    found = purchase_attribution(rows)
    assert rows_of_spark(found) == {(0, 100, 7, 8, 50, 51, 50): 1}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = purchase_attribution(rows)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    by_pair = [i for i, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(user_id#\d+L, item_id#\d+L, \d+\)", line)]
    # Only the last row of each stretch of time is sent by user and item alone.
    assert by_pair and all("isnull(_we0" in "".join(plan[i + 1:i + 5]) for i in by_pair)
