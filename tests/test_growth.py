"""Work that must not grow faster than the input: what is counted, sorted or sent."""

from collections import Counter

from pyspark.sql import functions as F

from eventlens.operators import heavy_hitters, ranking, visits, windowed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _views(spark, n=400):
    # Made-up views: item 1 often, the others now and then.
    return spark.createDataFrame([(1 if i % 3 == 0 else i % 37, 40 * i) for i in range(n)], "item_id bigint, ts bigint")


def test_single_windows_are_never_shuffled(spark):
    plan = _plan(windowed.sliding_window_count(_views(spark)))
    assert plan.index("explode(sequence(") < plan.index("Exchange")


def test_stretches_add_earlier_counts(spark):
    views = _views(spark)
    early, late = views.where("ts < 7000"), views.where("ts >= 7000")
    stretches = windowed.window_stretches(late, earlier=windowed.sliding_window_count(early))
    expected = Counter((item, 300_000 * (ts // 300 + k)) for item, ts in views.collect() for k in range(1, 13))
    got = windowed.each_window(stretches).collect()
    assert len(got) == len(expected) and {(r.item_id, r.window_end): r.cnt for r in got} == expected


def test_counts_are_sorted_in_small_parts(spark):
    # Merged into one partition, the counts of a long history don't fit a task's memory.
    views = spark.range(2000).selectExpr("id AS item_id", "id AS ts")
    parts = windowed.window_stretches(views).select(F.spark_partition_id().alias("part")).distinct().count()
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_few_counts_are_sorted_for_a_ranking(spark):
    # Made-up counts with many ties; window 2 has fewer items than places.
    rows = [(1, i, 5 + i * 7919 % 50) for i in range(1000)] + [(2, 5, 9), (2, 4, 9)]
    counts = spark.createDataFrame(rows, "window_end bigint, item_id bigint, cnt bigint")
    assert ranking._contenders(counts, 3, "item_id").count() < 100
    got = sorted((r.window_end, r.rnk, r.item_id, r.cnt) for r in ranking.window_top_n(counts, 3).collect())
    first = sorted(rows[:1000], key=lambda r: (-r[2], r[1]))[:3]
    assert got == [(1, k, i, c) for k, (_, i, c) in enumerate(first, 1)] + [(2, 1, 4, 9), (2, 2, 5, 9)]


def test_summaries_are_cut_before_they_are_fanned_out(spark):
    plan = _plan(heavy_hitters.approx_window_top_n(_views(spark), epsilon=0.01))
    assert "WindowGroupLimit" in plan[plan.rindex("explode(sequence("):]


def test_only_views_of_bought_items_are_counted(spark, monkeypatch):
    # Made-up views of 50 items, of which the user buys one.
    views = spark.createDataFrame([(1, i, 100, 2) for i in range(50)], "user_id bigint, item_id bigint, ts bigint, n bigint")
    bought = spark.createDataFrame([(0, 0, 1, 7, 200)], "partition int, offset bigint, user_id bigint, item_id bigint, ts bigint")
    counted, plan_chunks = [], visits.plan_chunks

    def counting(df, *args):
        counted.append(df.count())
        return plan_chunks(df, *args)

    monkeypatch.setattr(visits, "plan_chunks", counting)
    assert [(r.views, r.last_view_ts) for r in visits.recent_views(bought, views, 150).collect()] == [(2, 100)]
    assert counted == [3]  # the view, the purchase and the start of its lookback
