"""Matching a user's events with an item as a stream: replays in several micro-batches,
with a restart midway, must give what plain SQL finds in the whole feed."""

import tempfile

import pytest

from compare import diff, duck
from eventlens.operators import visits
from eventlens.plans import behavior, behavior_sql
from eventlens.sources.tables import SCHEMAS, stream_folder
from eventlens.streaming import shop_jobs
from test_streaming import Replay


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("start, label, sql", [
    (shop_jobs.purchase_attribution_job, "purchases", behavior_sql.PURCHASES_WITH_RECENT_VIEWS),
    (shop_jobs.abandoned_cart_job, "carts", behavior_sql.ABANDONED_CARTS),
])
def test_replays_match_the_whole_feed(spark, data_root, start, label, sql, tables):
    job_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    replay = Replay(data_root, "behavior_log", pieces=4, tables=tables)
    for _ in replay.rounds():
        job = start(spark, replay.stream(spark), job_dir)
    assert diff(job.read(label), duck(replay.base), sql) == ""


def feed(spark, *batches):
    """A landing folder with one file per batch of made-up events ``(user, item, kind, ts)``."""
    import os

    folder, sent = tempfile.mkdtemp(prefix="run-", dir="/tmp"), 0
    for i, events in enumerate(batches):
        rows = []
        for user, item, kind, ts in events:
            sent += 1
            rows.append((None, f"{user},{item},1,{kind},{ts}".encode(), "t", 0, sent, sent, 0))
        schema = SCHEMAS["behavior_log"]
        frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, n bigint, timestampType int")
        frame = frame.selectExpr("key", "value", "topic", "partition", "offset", "timestamp_seconds(n) AS timestamp", "timestampType")
        frame.coalesce(1).write.parquet(f"{folder}/{i}")
        (part,) = [f for f in os.listdir(f"{folder}/{i}") if f.endswith(".parquet")]
        os.makedirs(f"{folder}/in", exist_ok=True)
        os.link(f"{folder}/{i}/{part}", f"{folder}/in/{i}.parquet")
        os.utime(f"{folder}/in/{i}.parquet", (1_000_000 + i * 10, 1_000_000 + i * 10))
    return stream_folder(spark, f"{folder}/in", schema, max_files_per_trigger=1)


def test_views_count_at_both_ends_of_the_day_and_in_any_order(spark):
    job_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = feed(
        spark,
        [(1, 1, "pv", 99_999), (1, 1, "pv", 100_000), (1, 1, "pv", 100_000), (1, 1, "buy", 186_400), (2, 1, "buy", 186_400)],
        [(1, 1, "pv", 186_400), (1, 1, "pv", 186_401), (1, 1, "pv", 100_001), (1, 2, "buy", 190_000)],
        [(3, 3, "pv", 300_000)],
        [(3, 3, "pv", 500_000)],
    )
    job = shop_jobs.purchase_attribution_job(spark, stream, job_dir)
    found = {(r.user_id, r.item_id): (r.views, r.last_view_ts) for r in job.read("purchases").collect()}
    # The view at 100,001 came when it was late.
    assert found == {(1, 1): (3, 186_400), (2, 1): (0, None), (1, 2): (0, None)}
    assert [r.ts for r in job.read("late").collect()] == [100_001]
    # Nothing from before the last day is remembered.
    states = spark.read.parquet(f"{job_dir}/state/views/batch_id=3")
    assert [r.ts for r in states.collect()] == [500_000]
    assert spark.read.parquet(f"{job_dir}/state/purchases/batch_id=3").count() == 0


def test_carts_bought_in_time_are_not_abandoned(spark):
    job_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = feed(
        spark,
        [(1, 1, "buy", 1_000), (1, 1, "cart", 1_000), (1, 2, "cart", 1_000), (1, 2, "cart", 1_000), (1, 3, "cart", 1_000), (1, 4, "buy", 999), (1, 4, "cart", 1_000)],
        [(1, 2, "buy", 87_400), (1, 3, "buy", 87_401)],
        [(9, 9, "pv", 89_201), (9, 9, "pv", 2**63 - 1)],
    )
    job = shop_jobs.abandoned_cart_job(spark, stream, job_dir)
    assert sorted((r.item_id, r.cart_ts) for r in job.read("carts").collect()) == [(3, 1_000), (4, 1_000)]


def test_any_64_bit_time_has_recent_views_and_a_next_purchase(spark):
    low, high = -(2**63), 2**63 - 1
    purchases = spark.createDataFrame([(0, 1, 1, 1, low), (0, 2, 1, 1, high)], shop_jobs.PURCHASES)
    views = spark.createDataFrame([(1, 1, low, 2), (1, 1, high - 5, 1)], shop_jobs.VIEWS)
    found = visits.recent_views(purchases, views, 10).collect()
    assert sorted((r.ts, r.views, r.last_view_ts) for r in found) == [(low, 2, low), (high, 1, high - 5)]
    seconds = spark.createDataFrame([(1, 1, low, True, False), (1, 1, 5, False, True), (1, 1, high, True, False)], shop_jobs.CART_SECONDS)
    assert {r.ts: r.next_purchase for r in visits.with_next_purchase(seconds).collect()} == {low: 5, 5: 5, high: None}


def test_visitor_retention(spark, table_set):
    assert diff(behavior.visitor_retention(spark, table_set), duck(table_set), behavior_sql.VISITOR_RETENTION) == ""
