"""Streaming jobs over the behaviour topic ``(key, value, topic, partition,
offset, timestamp, timestampType)``.

Records are taken in arrival order ``(timestamp, partition, offset)``. The
watermark a record sees is the largest event time among the parsed records
before it, of any behaviour; a page view counts only in the sliding windows
that were still open at its arrival. Between micro-batches the job carries the
watermark and the counts of windows that have not been reported yet, so its
outputs equal the batch result over the whole topic whatever the batch
boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.windows import ends_before, ends_by, floor_div, windows_ended_by
from eventlens.operators import ingest, lateness, ranking, routing, windowed
from eventlens.operators.scans import plan_chunks, running_max_per_key
from eventlens.session import stored
from eventlens.sources.kafka import string_records
from eventlens.streaming.batches import BatchOutput, CarriedState, JobLog, KeyedOutput
from eventlens.streaming.sensor_jobs import WATERMARK_STATE, StreamJob, _advance, _attempts, _carry, _launch, _max_ts

RECORD_KEY = ("partition", "offset")
BEHAVIOR_SCHEMA = (
    "partition int, offset bigint, user_id bigint, item_id bigint, category_id int, "
    "behavior string, ts bigint, date_str string"
)
OPEN_COUNTS = "item_id bigint, window_end bigint, cnt bigint"
REPORT_SCHEMA = "window_end bigint, report string"
PARTITION_TIMES = "partition int, ts bigint"
EVENT = ("user_id", "item_id", "category_id", "behavior", "ts")


def hot_items_job(
    spark: SparkSession,
    records: DataFrame,
    job_dir: str,
    n: int = 3,
    size: int = windowed.HOUR,
    slide: int = windowed.FIVE_MINUTES,
    on_bad_number: str = "drop",
    processing_time: str | None = None,
    max_lead: int | None = None,
) -> StreamJob:
    """Every ``slide`` seconds of event time, a report of the ``n`` most viewed
    items of the last ``size`` seconds.

    One producer with a fast clock, or one that writes milliseconds, would end all
    windows at once. With ``max_lead``, records whose event time is more than so many
    seconds after the time they were sent neither count nor end windows. They go to one
    more output, ``ahead``, and to no other.

    Outputs: ``data`` (parsed records), ``agg`` (the counts of each window once
    the watermark reaches its end), ``result`` (one report per window once the
    watermark passes its end) and ``late`` (page views that missed windows
    already closed, with how many)."""
    log = JobLog(spark, f"{job_dir}/commits")
    labels = ("data", "agg", "result", "late") + (() if max_lead is None else ("ahead",))
    outputs = {label: BatchOutput(spark, f"{job_dir}/{label}", log) for label in labels}
    open_counts = CarriedState(spark, f"{job_dir}/state/windows", OPEN_COUNTS, log)
    watermark = CarriedState(spark, f"{job_dir}/state/watermark", WATERMARK_STATE, log)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt, previous = _attempts(log, batch_id)
        parsed = ingest.ingest_user_behavior(
            lateness.with_arrival_order(batch), on_bad_number=on_bad_number, carry=(*RECORD_KEY, "_arrival")
        )
        every = parsed = parsed.persist()
        views = stretches = None
        try:
            if max_lead is not None:
                ahead = F.col("ts") > floor_div(F.col("_arrival"), 1_000_000) + F.lit(max_lead)
                outputs["ahead"].write(every.where(ahead).drop("_arrival"), batch_id, attempt)
                parsed = every.where(~ahead)
            outputs["data"].write(parsed.drop("_arrival"), batch_id, attempt)
            before = _max_ts(watermark, batch_id, previous)
            chunking = plan_chunks(parsed, "_arrival")
            seen = parsed.select(*RECORD_KEY, "_arrival", "item_id", "behavior", "ts")
            marked = lateness.with_watermark(seen, lateness.ARRIVAL_ORDER, "ts", 0, chunking, _carry(before))
            views = (
                routing.filter_behavior(marked)
                .select(*RECORD_KEY, "item_id", "ts", "watermark")
                .withColumn("_late", windows_ended_by(F.col("watermark"), F.col("ts"), size, slide))
                .persist()
            )
            outputs["late"].write(
                views.where(F.col("_late") >= 1).select(
                    "partition", "offset", "item_id", "ts", "watermark", F.col("_late").alias("late_windows")),
                batch_id,
                attempt,
            )
            stretches = windowed.window_stretches(
                views, ["item_id"], size=size, slide=slide, first_window=F.col("_late"),
                earlier=open_counts.before(batch_id, previous)).persist()
            merged = windowed.each_window(stretches, slide)
            after = _advance(spark, watermark, batch_id, attempt, before, parsed)
            end = F.col("window_end")
            outputs["agg"].write(merged.where(ends_by(end, after) & ~ends_by(end, before)), batch_id, attempt)
            ranked = ranking.window_top_n(merged.where(ends_before(end, after) & ~ends_before(end, before)), n)
            outputs["result"].write(ranking.window_top_n_report(ranked), batch_id, attempt)
            open_counts.after(merged.where(~ends_before(end, after)), batch_id, attempt)
            log.commit(batch_id, attempt)
        finally:
            every.unpersist()
            for cached in (views, stretches):
                if cached is not None:
                    cached.unpersist()

    query = _launch(records, handle, job_dir, processing_time)
    return StreamJob(outputs, query, {
        "data": BEHAVIOR_SCHEMA,
        "ahead": BEHAVIOR_SCHEMA,
        "agg": OPEN_COUNTS,
        "result": REPORT_SCHEMA,
        "late": "partition int, offset bigint, item_id bigint, ts bigint, watermark bigint, late_windows int",
    })


def hot_items_by_partition_job(
    spark: SparkSession,
    records: DataFrame,
    job_dir: str,
    partitions: int,
    n: int = 3,
    size: int = windowed.HOUR,
    slide: int = windowed.FIVE_MINUTES,
    on_bad_number: str = "drop",
    processing_time: str | None = None,
) -> StreamJob:
    """The hot-items reports for a topic whose partitions are read at different speeds.

    Every partition has its own watermark, the largest event time so far in offset
    order, and a view counts in the windows that this watermark has not ended. A window
    is reported once the watermarks of all ``partitions`` partitions are past its end;
    none can add to it any more, so reports don't depend on which partition was read
    first. A partition that never sends a valid record must not be counted in
    ``partitions``, as it would hold back every report. Output: ``result``."""
    log = JobLog(spark, f"{job_dir}/commits")
    result = BatchOutput(spark, f"{job_dir}/result", log)
    open_counts = CarriedState(spark, f"{job_dir}/state/windows", OPEN_COUNTS, log)
    reached = CarriedState(spark, f"{job_dir}/state/partitions", PARTITION_TIMES, log)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt, previous = _attempts(log, batch_id)
        parsed = ingest.ingest_user_behavior(batch, on_bad_number=on_bad_number, carry=RECORD_KEY).persist()
        stretches = None
        try:
            before = reached.before(batch_id, previous)
            marked = running_max_per_key(
                parsed.select(*RECORD_KEY, "item_id", "behavior", "ts"), ["partition"], ["offset"], "ts", plan_chunks(parsed, "offset"), "watermark", before)
            stretches = windowed.window_stretches(
                routing.filter_behavior(marked), ["item_id"], size=size, slide=slide,
                first_window=windows_ended_by(F.col("watermark"), F.col("ts"), size, slide),
                earlier=open_counts.before(batch_id, previous)).persist()
            merged = windowed.each_window(stretches, slide)
            times = before.unionByName(parsed.select("partition", "ts")).groupBy("partition").agg(F.max("ts").alias("ts"))
            heard = reached.after(times, batch_id, attempt).agg(F.count("ts").alias("n"), F.min("ts").alias("slowest")).first()
            due = ends_before(F.col("window_end"), heard["slowest"] if heard["n"] >= max(partitions, 1) else None)
            ranked = ranking.window_top_n(merged.where(due), n)
            result.write(ranking.window_top_n_report(ranked), batch_id, attempt)
            open_counts.after(merged.where(~due), batch_id, attempt)
            log.commit(batch_id, attempt)
        finally:
            parsed.unpersist()
            if stretches is not None:
                stretches.unpersist()

    query = _launch(records, handle, job_dir, processing_time)
    return StreamJob({"result": result}, query, {"result": REPORT_SCHEMA})


def distinct_events_job(
    spark: SparkSession,
    records: DataFrame,
    job_dir: str,
    on_bad_number: str = "drop",
    processing_time: str | None = None,
) -> StreamJob:
    """Every event once, however often and however late producers repeat it. Records
    that agree in all typed fields are one event. Output: ``events``.

    The state holds one entry per event, for good, since a repeat may come at any time;
    for long-running jobs choose Spark's RocksDB state store. Repeats that lie close
    together are dropped before the shuffle, so that an event sent a million times
    doesn't fill one task."""
    events = BatchOutput(spark, f"{job_dir}/events")
    parsed = ingest.ingest_user_behavior(records, on_bad_number=on_bad_number).select(*EVENT)
    new = parsed.mapInArrow(_without_close_repeats, parsed.schema).dropDuplicates()
    query = _launch(new, events.write, job_dir, processing_time)
    return StreamJob({"events": events}, query, {
        "events": "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint"})


def _without_close_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each Arrow batch without rows it has twice."""
    for batch in batches:
        distinct = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([])
        yield from distinct.select(batch.schema.names).to_batches()


def correct_reports(parsed: DataFrame, reports: KeyedOutput, revision: int, n: int = 3) -> DataFrame:
    """Correct published hot-items reports that late views have made wrong.

    ``parsed`` holds all records so far and ``reports`` the published reports, keyed by
    ``window_end``. Windows that ended before the largest event time are counted anew,
    late views included. Reports that differ are written to ``reports`` as ``revision``
    (larger than those it has) and returned: ``(window_end, published_report,
    corrected_report)``, the former null if the window had no report."""
    latest = parsed.agg(F.max("ts").alias("m")).first()["m"]
    counts = windowed.sliding_window_count(routing.filter_behavior(parsed), ["item_id"])
    closed = counts.where(ends_before(F.col("window_end"), latest))
    full = ranking.window_top_n_report(ranking.window_top_n(closed, n)).withColumnRenamed("report", "corrected_report")
    published = reports.read(REPORT_SCHEMA).withColumnRenamed("report", "published_report")
    wrong = full.join(published, "window_end", "left").where(
        ~F.col("published_report").eqNullSafe(F.col("corrected_report")))
    found = stored(wrong.select("window_end", "published_report", "corrected_report"), "report-corrections")
    reports.write(found.select("window_end", F.col("corrected_report").alias("report")), revision)
    return found


def topic_copy_job(
    records: DataFrame,
    out: str,
    checkpoint: str,
    processing_time: str | None = None,
):
    """Copy every record's decoded value to a Parquet output. The file sink
    commits each batch once, so a restart neither loses nor repeats records."""
    writer = (
        string_records(records).writeStream.format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
