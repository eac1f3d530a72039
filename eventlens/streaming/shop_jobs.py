"""Streaming jobs that match what one user did with one item, up to a day apart.

The watermark before a record is the largest event time among the parsed records before
it, of any behaviour, minus ``delay`` seconds. A record below it is late: it goes to the
output ``late`` and changes nothing else. A row is written once no record that is still
in time could change it. Until then a job remembers the events that the row needs, counted
per second, and forgets them as event time passes. Outputs don't depend on how the input
is cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ingest, lateness, visits
from eventlens.operators.scans import plan_chunks
from eventlens.streaming.batches import BatchOutput, CarriedState, JobLog
from eventlens.streaming.sensor_jobs import WATERMARK_STATE, StreamJob, _advance, _attempts, _carry, _launch, _max_ts

DAY = 86_400
HALF_HOUR = 1_800
LATE_SCHEMA = "partition int, offset bigint, user_id bigint, item_id bigint, behavior string, ts bigint, watermark bigint"
PURCHASES = "partition int, offset bigint, user_id bigint, item_id bigint, ts bigint"
VIEWS = "user_id bigint, item_id bigint, ts bigint, n bigint"
CART_SECONDS = "user_id bigint, item_id bigint, ts bigint, carted boolean, bought boolean"

# Takes the events in time, the remembered tables and a test "this time plus so many
# seconds is over"; gives the rows to write and the tables to remember.
Match = Callable[[DataFrame, dict[str, DataFrame], Callable[[Column, int], Column]], tuple[DataFrame, dict[str, DataFrame]]]


def _over(mark: int | None) -> Callable[[Column, int], Column]:
    """Tests if ``time`` plus ``seconds`` is below the watermark ``mark``."""

    def test(time: Column, seconds: int = 0) -> Column:
        limit = None if mark is None else mark - seconds
        return F.lit(False) if limit is None or limit < -(2**63) else time < F.lit(limit).cast("bigint")

    return test


def _matching_job(
    spark: SparkSession,
    records: DataFrame,
    job_dir: str,
    label: str,
    schema: str,
    remembered: dict[str, str],
    match: Match,
    delay: int,
    on_bad_number: str,
    processing_time: str | None,
) -> StreamJob:
    log = JobLog(spark, f"{job_dir}/commits")
    outputs = {name: BatchOutput(spark, f"{job_dir}/{name}", log) for name in (label, "late")}
    states = {name: CarriedState(spark, f"{job_dir}/state/{name}", columns, log) for name, columns in remembered.items()}
    watermark = CarriedState(spark, f"{job_dir}/state/watermark", WATERMARK_STATE, log)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt, previous = _attempts(log, batch_id)
        parsed = ingest.ingest_user_behavior(
            lateness.with_arrival_order(batch), on_bad_number=on_bad_number, carry=("partition", "offset", "_arrival")
        ).drop("category_id", "date_str").persist()
        marked = None
        try:
            before = _max_ts(watermark, batch_id, previous)
            chunks = plan_chunks(parsed, "_arrival")
            marked = lateness.with_watermark(parsed, lateness.ARRIVAL_ORDER, "ts", delay, chunks, _carry(before)).persist()
            late = F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))
            columns = [c.split()[0] for c in LATE_SCHEMA.split(", ")]
            outputs["late"].write(marked.where(late).select(*columns), batch_id, attempt)
            after = _advance(spark, watermark, batch_id, attempt, before, parsed)
            known = {name: state.before(batch_id, previous) for name, state in states.items()}
            found, kept = match(marked.where(~late), known, _over(None if after is None else max(after - delay, -(2**63))))
            outputs[label].write(found, batch_id, attempt)
            for name, state in states.items():
                state.after(kept[name], batch_id, attempt)
            log.commit(batch_id, attempt)
        finally:
            parsed.unpersist()
            if marked is not None:
                marked.unpersist()

    query = _launch(records, handle, job_dir, processing_time)
    return StreamJob(outputs, query, {label: schema, "late": LATE_SCHEMA})


def purchase_attribution_job(
    spark: SparkSession,
    records: DataFrame,
    job_dir: str,
    lookback: int = DAY,
    delay: int = HALF_HOUR,
    on_bad_number: str = "drop",
    processing_time: str | None = None,
) -> StreamJob:
    """Every purchase with the buyer's views of the item in the ``lookback`` seconds up to
    it, whichever arrives first. Outputs: ``purchases`` and ``late``.

    A purchase waits until the watermark has passed it. A view is remembered for
    ``lookback`` seconds longer than that."""

    def match(events, known, over):
        bought = F.col("behavior") == visits.PURCHASE
        purchases = known["purchases"].unionByName(events.where(bought).select("partition", "offset", "user_id", "item_id", "ts"))
        new = events.where(F.col("behavior") == visits.VIEW).select("user_id", "item_id", "ts", F.lit(1).cast("bigint").alias("n"))
        views = known["views"].unionByName(new).groupBy("user_id", "item_id", "ts").agg(F.sum("n").alias("n"))
        found = visits.recent_views(purchases.where(over(F.col("ts"), 0)), views, lookback)
        return found, {
            "purchases": purchases.where(~over(F.col("ts"), 0)),
            "views": views.where(~over(F.col("ts"), lookback)),
        }

    return _matching_job(
        spark, records, job_dir, "purchases", f"{PURCHASES}, views bigint, last_view_ts bigint",
        {"purchases": PURCHASES, "views": VIEWS}, match, delay, on_bad_number, processing_time)


def abandoned_cart_job(
    spark: SparkSession,
    records: DataFrame,
    job_dir: str,
    wait: int = DAY,
    delay: int = HALF_HOUR,
    on_bad_number: str = "drop",
    processing_time: str | None = None,
) -> StreamJob:
    """Every item that a user put in the cart and didn't buy within ``wait`` seconds, once
    per user, item and second. Outputs: ``carts`` and ``late``.

    A cart event is remembered until it is bought or written, a purchase until the
    watermark has passed it."""

    def match(events, known, over):
        kind = F.col("behavior")
        new = events.where(kind.isin(visits.CART, visits.PURCHASE)).select(
            "user_id", "item_id", "ts", (kind == visits.CART).alias("carted"), (kind == visits.PURCHASE).alias("bought"))
        seconds = known["seconds"].unionByName(new).groupBy("user_id", "item_id", "ts").agg(
            F.max("carted").alias("carted"), F.max("bought").alias("bought"))
        waiting = F.col("carted") & ~F.coalesce(F.try_subtract("next_purchase", "ts") <= wait, F.lit(False))
        seconds = visits.with_next_purchase(seconds).withColumn("carted", waiting)
        due = over(F.col("ts"), wait)
        found = seconds.where(F.col("carted") & due).select("user_id", "item_id", F.col("ts").alias("cart_ts"))
        kept = seconds.select(
            "user_id", "item_id", "ts", (F.col("carted") & ~due).alias("carted"), (F.col("bought") & ~over(F.col("ts"), 0)).alias("bought"))
        return found, {"seconds": kept.where("carted OR bought")}

    return _matching_job(
        spark, records, job_dir, "carts", "user_id bigint, item_id bigint, cart_ts bigint",
        {"seconds": CART_SECONDS}, match, delay, on_bad_number, processing_time)
