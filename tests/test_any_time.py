"""Times that are no epoch seconds, up to both ends of 64 bits, stop no job."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.operators import lateness, visits, windowed
from eventlens.sources.tables import SCHEMAS, stream_folder
from eventlens.streaming import behavior_jobs

NOW = 1_772_409_600
ODD_TIMES = [NOW * 10**3, NOW * 10**6, NOW * 10**9, 2**63 - 1, -(2**63), 0]


def test_batch_windows_take_any_time(spark):
    rows = [(i, "a", ts, 1.0) for i, ts in enumerate([NOW, NOW + 1, -(2**63), *ODD_TIMES, NOW])]
    readings = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, tp double")
    ends = [r["window_end"] for r in windowed.tumbling_min_last(readings).collect()]
    assert ends.count(None) == 1 and len(ends) == len({r[2] // 10 for r in rows})
    # The last reading comes after all windows but the very last have closed.
    assert {r["seq"] for r in lateness.late_row_drop(readings).collect()} == {0, 1, 3, 4, 5, 6}
    assert lateness.late_side_output(readings, delay=5).count() == len(rows)
    assert lateness.windowed_min_with_lateness(readings, lateness=60).count() == 4
    events = readings.select(F.lit(1).alias("user_id"), F.lit(2).alias("item_id"), F.lit("pv").alias("behavior"), "ts")
    assert visits.user_sessions(events).agg(F.sum("events")).first()[0] == len(rows)
    assert visits.hourly_traffic(events).agg(F.sum("page_views")).first()[0] == len(rows)


def test_watermark_scan_shuffles_the_rows_once(spark):
    readings = spark.range(1000).select(F.col("id").alias("seq"), F.lit("a").alias("id"), F.col("id").alias("ts"), F.lit(1.0).alias("tp"))
    marked = lateness.event_time_watermark(readings)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One for the rows; the maxima of the chunks are combined before theirs.
    assert plan.count("Exchange hashpartitioning") == 2 and "partial_max" in plan


@pytest.mark.parametrize("max_lead", [None, 60])
def test_hot_items_job_takes_any_time_and_restarts(spark, max_lead):
    landing, job_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up views of one item, each sent when it happened; odd times come in between.
    rounds = [[NOW, *ODD_TIMES[:3]], [NOW + 60, 2**63 - 1], [NOW + 7200, -(2**63)]]
    offset = 0
    for i, times in enumerate(rounds):
        rows = []
        for ts in times:
            offset += 1
            sent = NOW + i * 60 if i < 2 else NOW + 7200
            rows.append((b"1", f"1,5,1,pv,{ts}".encode(), "t", 0, offset, sent * 1000 + offset))
        records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, ms bigint")
        records = records.select("key", "value", "topic", "partition", "offset", F.timestamp_millis("ms").alias("timestamp"), F.lit(0).alias("timestampType"))
        records.toPandas().to_parquet(f"{landing}/part-{i}.parquet", coerce_timestamps="us")
        os.utime(f"{landing}/part-{i}.parquet", (1_000_000 + i * 10, 1_000_000 + i * 10))
        if i != 1:  # the job runs again after two more files
            stream = stream_folder(spark, landing, SCHEMAS["behavior_log"], max_files_per_trigger=1)
            job = behavior_jobs.hot_items_job(spark, stream, job_dir, max_lead=max_lead)
    reports = {r["window_end"] // 1000: r["report"] for r in job.read("result").collect()}
    # Without a guard, the wrong clocks close the window before its second view.
    assert reports[NOW + 300].endswith("count:1" if max_lead is None else "count:2")
    if max_lead is None:
        assert job.read("data").count() == offset
    else:
        assert job.read("ahead").count() == 4 and job.read("data").count() == offset - 4
        assert len([end for end in reports if end > 0 and reports[end].endswith("count:2")]) == 12
