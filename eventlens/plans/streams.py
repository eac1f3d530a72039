"""The streaming jobs run over the feed tables, read as streams.

Each function starts the job on a fresh folder under the shared checkpoint
location, processes everything available (``availableNow``), and returns the
job's result table. In production the same job functions run continuously on a
topic or a landing folder (see :mod:`eventlens.streaming`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_job_dir
from eventlens.sources.tables import stream_table
from eventlens.plans.behavior import behavior
from eventlens.streaming import behavior_jobs, sensor_jobs, shop_jobs, word_jobs
from eventlens.streaming.batches import KeyedOutput


def streamed_lines(spark: SparkSession, base_dir: str, table: str = "word_lines") -> DataFrame:
    """Every line of a text feed read as a stream: ``(seq, value)``."""
    job = new_job_dir(spark, "line_stream_ingest")
    word_jobs.line_stream_ingest(stream_table(spark, base_dir, table), f"{job}/out", f"{job}/checkpoint")
    return spark.read.schema("seq bigint, value string").parquet(f"{job}/out")


def copied_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the behaviour topic with its value decoded to text:
    ``(partition, offset, value)``."""
    job = new_job_dir(spark, "topic_copy")
    behavior_jobs.topic_copy_job(stream_table(spark, base_dir, "behavior_log"), f"{job}/out", f"{job}/checkpoint")
    return spark.read.schema("partition int, offset bigint, value string").parquet(f"{job}/out")


def _hot_items(spark: SparkSession, base_dir: str) -> sensor_jobs.StreamJob:
    job = new_job_dir(spark, "hot_items")
    return behavior_jobs.hot_items_job(spark, stream_table(spark, base_dir, "behavior_log"), job)


def streamed_hot_item_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reports of the streaming hot-items job over the whole topic."""
    return _hot_items(spark, base_dir).read("result")


def reports_despite_wrong_clocks(spark: SparkSession, base_dir: str, max_lead: int = 60) -> DataFrame:
    """The hot-items reports without events dated more than ``max_lead`` seconds after
    they were sent."""
    job = new_job_dir(spark, "hot_items_clock_guard")
    records = stream_table(spark, base_dir, "behavior_log")
    return behavior_jobs.hot_items_job(spark, records, job, max_lead=max_lead).read("result")


def hot_items_output_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the hot-items job and count the rows of each labelled output
    (``data``, ``agg``, ``result``): ``(label, rows)``."""
    job = _hot_items(spark, base_dir)
    counts = [
        job.read(label).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("label"), "rows")
        for label in ("data", "agg", "result")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def streamed_reports_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hot-items reports with a watermark per topic partition."""
    job = new_job_dir(spark, "hot_items_by_partition")
    sending = behavior(spark, base_dir).select("partition").distinct().count()
    records = stream_table(spark, base_dir, "behavior_log")
    return behavior_jobs.hot_items_by_partition_job(spark, records, job, sending).read("result")


def corrected_item_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the streaming job's reports to a table, correct those that late views
    have made wrong, and return the corrections."""
    job = _hot_items(spark, base_dir)
    reports = KeyedOutput(spark, f"{new_job_dir(spark, 'hot_items_reports')}/reports", ["window_end"])
    reports.write(job.read("result"), 0)
    return behavior_jobs.correct_reports(job.read("data"), reports, 1)


def streamed_distinct_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed behaviour events without repeats by producers."""
    job = new_job_dir(spark, "distinct_events")
    return behavior_jobs.distinct_events_job(spark, stream_table(spark, base_dir, "behavior_log"), job).read("events")


def streamed_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with the buyer's views of the item in the day before."""
    job = new_job_dir(spark, "purchase_attribution")
    return shop_jobs.purchase_attribution_job(spark, stream_table(spark, base_dir, "behavior_log"), job).read("purchases")


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that users put in the cart and didn't buy within a day."""
    job = new_job_dir(spark, "abandoned_carts")
    return shop_jobs.abandoned_cart_job(spark, stream_table(spark, base_dir, "behavior_log"), job).read("carts")


def streamed_window_minimum(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming per-sensor 10-second window minimum."""
    job = new_job_dir(spark, "sensor_window_min")
    run = sensor_jobs.window_min_job(spark, stream_table(spark, base_dir, "sensor_lines"), job, on_bad_number="drop")
    return run.read("window")


def streamed_window_minimum_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming window minimum with one minute of allowed lateness."""
    job = new_job_dir(spark, "sensor_window_min_late")
    run = sensor_jobs.window_min_job(
        spark, stream_table(spark, base_dir, "sensor_lines"), job, allowed_lateness=60, on_bad_number="drop")
    return run.read("window")


def streamed_rise_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rise alerts of the streaming rise-and-split job."""
    job = new_job_dir(spark, "sensor_rise_and_split")
    run = sensor_jobs.rise_and_split_job(spark, stream_table(spark, base_dir, "sensor_lines"), job, on_bad_number="drop")
    return run.read("alert")


def streamed_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of the streaming jump-alert job."""
    job = new_job_dir(spark, "sensor_jump_alert")
    run = sensor_jobs.jump_alert_job(spark, stream_table(spark, base_dir, "sensor_lines"), job, on_bad_number="drop")
    return run.read("alert")


def streamed_word_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word totals of the streaming word-count job."""
    job = new_job_dir(spark, "running_word_count")
    run = word_jobs.running_word_count_job(spark, stream_table(spark, base_dir, "word_lines"), job)
    return run.read("counts")


def upserted_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word-totals table after merging every batch of the text stream."""
    job = new_job_dir(spark, "word_count_upsert")
    return word_jobs.word_count_upsert_job(spark, stream_table(spark, base_dir, "word_lines"), job).read("totals")
