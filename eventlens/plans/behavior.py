"""Batch jobs over the behaviour topic (``behavior_log``): parsing, page-view
windows, rankings and reports.

Each function takes the session and the folder holding the feed tables and
returns the job's result as a DataFrame. Bad numbers are dropped here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.windows import ends_before, ends_by, windows_ended_by
from eventlens.operators import funnel, heavy_hitters, ingest, lateness, ranking, routing, visits, windowed
from eventlens.operators.scans import plan_chunks
from eventlens.session import new_job_dir, stored
from eventlens.sources.tables import read_table
from eventlens.streaming.batches import BatchOutput

RECORD_KEY = ("partition", "offset")


def behavior_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_log")


def behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed user-behaviour records with their topic partition and offset."""
    return ingest.ingest_user_behavior(behavior_records(spark, base_dir), on_bad_number="drop")


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record the behaviour parser rejects, with the reason."""
    return ingest.behavior_line_quarantine(behavior_records(spark, base_dir))


def page_views(spark: SparkSession, base_dir: str, kind: str = "pv") -> DataFrame:
    """Parsed records whose behaviour is exactly ``kind``."""
    return routing.filter_behavior(behavior(spark, base_dir), kind)


def item_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per item in 1-hour windows sliding by 5 minutes."""
    return windowed.sliding_window_count(page_views(spark, base_dir), ["item_id"])


def item_window_top3(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of every window."""
    return ranking.window_top_n(item_window_counts(spark, base_dir), n)


def item_window_reports(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """One text report per window of its ``n`` most viewed items: the batch
    backfill of the hot-items job, with no record treated as late."""
    return ranking.window_top_n_report(item_window_top3(spark, base_dir, n))


REPORT_SCHEMA = "window_end bigint, report string"


def write_reports(spark: SparkSession, reports: DataFrame, path: str) -> None:
    """Write reports keyed by window end as a new committed version of the
    table at ``path``; readers of :func:`read_reports` then see only this
    run's reports, so a rerun replaces earlier output without deleting it."""
    BatchOutput(spark, path).write(reports, 0)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports of the latest committed backfill at ``path``."""
    return BatchOutput(spark, path).read(REPORT_SCHEMA)


def backfill_item_reports(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Recompute every window's report over the whole topic history, write
    them to ``out`` (a fresh folder under the shared checkpoint folder by
    default) as its latest version, and return the written table."""
    out = out or f"{new_job_dir(spark, 'hot_items_backfill')}/reports"
    write_reports(spark, item_window_reports(spark, base_dir), out)
    return read_reports(spark, out)


def category_item_top3(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per window and category, the ``n`` most viewed items."""
    counts = windowed.sliding_window_count(page_views(spark, base_dir), ["category_id", "item_id"])
    return ranking.window_top_n(counts, n, key="item_id", group=("window_end", "category_id"))


def category_top3(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per window, the ``n`` categories with the most page views."""
    counts = windowed.sliding_window_count(page_views(spark, base_dir), ["category_id"])
    return ranking.window_top_n(counts, n, key="category_id")


def arrival_ordered_behavior(records: DataFrame) -> DataFrame:
    """Parsed records with the arrival-order column used by the watermark."""
    return ingest.ingest_user_behavior(
        lateness.with_arrival_order(records), on_bad_number="drop", carry=(*RECORD_KEY, "_arrival")
    )


def late_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views that arrived after some of their windows had closed."""
    return lateness.late_view_side_output(arrival_ordered_behavior(behavior_records(spark, base_dir)))


def closed_window_counts(parsed: DataFrame, final_watermark: int | None, strict: bool) -> DataFrame:
    """Item counts per window as the streaming job accepts them: every view
    counts only in windows still open at its arrival. Keeps windows closed by
    ``final_watermark`` (end below it when ``strict``, else at or below)."""
    chunking = plan_chunks(parsed, "_arrival")
    marked = lateness.with_watermark(parsed, lateness.ARRIVAL_ORDER, "ts", 0, chunking)
    views = routing.filter_behavior(marked)
    skip = windows_ended_by(F.col("watermark"), F.col("ts"), windowed.HOUR, windowed.FIVE_MINUTES)
    counts = windowed.sliding_window_count(views, ["item_id"], first_window=skip)
    closed = ends_before if strict else ends_by
    return counts.where(closed(F.col("window_end"), final_watermark))


def streamed_item_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reports the streaming hot-items job emits over the whole topic, in
    one batch: per-record watermarks, late views dropped from closed windows,
    and only windows the final watermark has passed."""
    parsed = arrival_ordered_behavior(behavior_records(spark, base_dir))
    final = parsed.agg(F.max("ts").alias("m")).first()["m"]
    counts = closed_window_counts(parsed, final, strict=True)
    return ranking.window_top_n_report(ranking.window_top_n(counts, 3))


def approx_item_top3(spark: SparkSession, base_dir: str, epsilon: float = 0.001) -> DataFrame:
    """Approximate top 3 items per sliding window, each estimate within
    ``epsilon`` of the window's views, from bounded per-task summaries."""
    return heavy_hitters.approx_window_top_n(page_views(spark, base_dir), epsilon=epsilon)


def stored_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed records, written to a table."""
    return stored(behavior(spark, base_dir), "behavior")


def quarantined_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected records, written to a quarantine table."""
    return stored(rejected_records(spark, base_dir), "rejected-records")


def stored_late_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The late views, written to a late output."""
    return stored(late_views(spark, base_dir), "late-views")


def hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views, distinct visitors and distinct buyers per hour."""
    return visits.hourly_traffic(behavior(spark, base_dir))


def purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with the buyer's earlier views of the item."""
    return visits.purchase_attribution(behavior(spark, base_dir))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of a day's new users came back one, two or more days later."""
    return visits.visitor_retention(behavior(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's visits, separated by half an hour without activity."""
    return visits.user_sessions(behavior(spark, base_dir))


def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each user got from viewing through the cart to buying. The number of users
    per step is written to a table of its own."""
    users = stored(funnel.conversion_funnel(behavior(spark, base_dir)), "conversion-funnel")
    stored(funnel.users_per_step(users), "funnel-steps")
    return users


def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct visitors per sliding window."""
    return windowed.sliding_unique_visitors(page_views(spark, base_dir))
