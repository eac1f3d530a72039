"""Streaming jobs over a feed of raw sensor lines ``(seq, received_at, line)``.

Each job handles its micro-batches with the batch operators and carries between
batches only what the next batch needs: the largest event time so far (the
watermark), each sensor's timer, and the windows still open.
Results therefore equal the batch result over the whole feed, whatever the
batch boundaries, and a restart from the checkpoint continues exactly.

Lines must arrive in ``seq`` order across batches (each file or topic offset
range of the feed holds later lines than the one before); within a batch the
order comes from ``seq`` itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.windows import is_open, tumbling_end
from eventlens.operators import alerts as alert_ops
from eventlens.operators import ingest, lateness, routing
from eventlens.operators.scans import plan_chunks
from eventlens.streaming.batches import BatchOutput, CarriedState, JobLog, KeyedOutput, run_to_end, start
from eventlens.streaming.keyed_state import with_previous

READING_SCHEMA = "seq bigint, id string, ts bigint, tp double"
WATERMARK_STATE = "max_ts bigint"


@dataclass
class StreamJob:
    """A started or finished streaming job and its labelled outputs."""

    outputs: dict[str, BatchOutput]
    query: StreamingQuery | None = None
    schemas: dict[str, str] = field(default_factory=dict)

    def read(self, label: str) -> DataFrame:
        return self.outputs[label].read(self.schemas.get(label))


def _launch(stream: DataFrame, handler, job_dir: str, processing_time: str | None, mode: str = "append") -> StreamingQuery:
    checkpoint = f"{job_dir}/checkpoint"
    if processing_time:
        return start(stream, handler, checkpoint, processing_time, mode=mode)
    return run_to_end(stream, handler, checkpoint, mode=mode)


def _attempts(log: JobLog, batch_id: int) -> tuple[str, str | None]:
    """A fresh attempt id for this batch and the committed attempt of the
    batch before it (whose state this batch continues)."""
    previous = log.committed_attempt(batch_id - 1) if batch_id > 0 else None
    return log.new_attempt(), previous


def _max_ts(watermark: CarriedState, batch_id: int, previous: str | None) -> int | None:
    row = watermark.before(batch_id, previous).first()
    return None if row is None else row["max_ts"]


def _advance(spark: SparkSession, watermark: CarriedState, batch_id: int, attempt: str,
             before: int | None, rows: DataFrame) -> int | None:
    """Store and return the largest event time after this batch."""
    batch_max = rows.agg(F.max("ts").alias("m")).first()["m"]
    after = max((v for v in (before, batch_max) if v is not None), default=None)
    watermark.after(spark.createDataFrame([(after,)], WATERMARK_STATE), batch_id, attempt)
    return after


def _carry(value: int | None):
    return None if value is None else F.lit(value).cast("bigint")


def jump_alert_job(
    spark: SparkSession,
    lines: DataFrame,
    job_dir: str,
    threshold: float = 10.0,
    on_bad_number: str = "fail",
    processing_time: str | None = None,
) -> StreamJob:
    """Parse readings and alert on jumps of more than ``threshold`` from each
    sensor's previous reading. Outputs: ``data`` (readings) and ``alert``."""
    log = JobLog(spark, f"{job_dir}/commits")
    outputs = {"data": BatchOutput(spark, f"{job_dir}/data", log), "alert": BatchOutput(spark, f"{job_dir}/alert", log)}

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = log.new_attempt()
        readings = batch.persist()
        try:
            outputs["data"].write(readings.select("seq", "id", "ts", "tp"), batch_id, attempt)
            outputs["alert"].write(alert_ops.jumps(readings, threshold), batch_id, attempt)
            log.commit(batch_id, attempt)
        finally:
            readings.unpersist()

    readings = with_previous(ingest.ingest_readings(lines, on_bad_number=on_bad_number))
    query = _launch(readings, handle, job_dir, processing_time)
    return StreamJob(outputs, query, {
        "data": READING_SCHEMA,
        "alert": "seq bigint, id string, prev_tp double, tp double, message string",
    })


WINDOW_STATE = "id string, window_end bigint, tp_min double, has_nan boolean, last_seq bigint, last_ts bigint"


def window_min_job(
    spark: SparkSession,
    lines: DataFrame,
    job_dir: str,
    size: int = 10,
    allowed_lateness: int = 0,
    on_bad_number: str = "fail",
    processing_time: str | None = None,
) -> StreamJob:
    """Per sensor and tumbling window of ``size`` seconds, the minimum reading
    and the time of the last-arrived one, with malformed lines read as
    sentinel readings.

    A reading joins its window while the window end plus ``allowed_lateness``
    is greater than its watermark. A window fires when the watermark reaches
    its end, and with lateness fires again for each late reading it accepts.
    Outputs: ``input`` (readings), ``window`` (keyed by ``id, window_end``;
    the latest revision is the result) and ``late`` (readings too late for
    their window)."""
    log = JobLog(spark, f"{job_dir}/commits")
    outputs = {
        "input": BatchOutput(spark, f"{job_dir}/input", log),
        "window": KeyedOutput(spark, f"{job_dir}/window", ["id", "window_end"], log),
        "late": BatchOutput(spark, f"{job_dir}/late", log),
    }
    open_windows = CarriedState(spark, f"{job_dir}/state/windows", WINDOW_STATE, log)
    watermark = CarriedState(spark, f"{job_dir}/state/watermark", WATERMARK_STATE, log)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt, previous = _attempts(log, batch_id)
        readings = ingest.ingest_readings_sentinel(batch, on_bad_number=on_bad_number).persist()
        marked = merged = None
        try:
            outputs["input"].write(readings, batch_id, attempt)
            before = _max_ts(watermark, batch_id, previous)
            marked = lateness.with_watermark(
                readings, ["seq"], "ts", 0, plan_chunks(readings, "seq"), _carry(before)).persist()
            ok = lateness.accepted(F.col("ts"), F.col("watermark"), size, allowed_lateness)
            outputs["late"].write(marked.where(~ok).select("seq", "id", "ts", "tp"), batch_id, attempt)
            partial = (
                marked.where(ok)
                .groupBy("id", tumbling_end(F.col("ts"), size).alias("window_end"))
                .agg(
                    F.min(F.when(~F.isnan("tp"), F.col("tp"))).alias("tp_min"),
                    F.max(F.isnan("tp")).alias("has_nan"),
                    F.max("seq").alias("last_seq"),
                    F.max_by("ts", "seq").alias("last_ts"),
                )
                .withColumn("_touched", F.lit(True))
            )
            merged = (
                open_windows.before(batch_id, previous).withColumn("_touched", F.lit(False))
                .unionByName(partial)
                .groupBy("id", "window_end")
                .agg(
                    F.min("tp_min").alias("tp_min"),
                    F.max("has_nan").alias("has_nan"),
                    F.max("last_seq").alias("last_seq"),
                    F.max_by("last_ts", "last_seq").alias("last_ts"),
                    F.max("_touched").alias("_touched"),
                )
                .persist()
            )
            after = _advance(spark, watermark, batch_id, attempt, before, readings)
            fire, still_open = F.lit(False), F.lit(True)
            if after is not None:
                newly_fired = F.lit(True) if before is None else F.col("window_end") > F.lit(before)
                fire = (F.col("window_end") <= F.lit(after)) & (newly_fired | F.col("_touched"))
                still_open = is_open(F.col("window_end"), F.lit(after), allowed_lateness)
            result = merged.where(fire).select(
                "id", "window_end", F.col("last_ts").alias("ts"),
                F.when(F.col("has_nan"), F.lit(float("nan"))).otherwise(F.col("tp_min")).alias("tp"),
            )
            outputs["window"].write(result, batch_id, attempt)
            open_windows.after(merged.where(still_open).drop("_touched"), batch_id, attempt)
            log.commit(batch_id, attempt)
        finally:
            readings.unpersist()
            for cached in (marked, merged):
                if cached is not None:
                    cached.unpersist()

    query = _launch(lines, handle, job_dir, processing_time)
    return StreamJob(outputs, query, {
        "input": READING_SCHEMA,
        "window": "id string, window_end bigint, ts bigint, tp double",
        "late": READING_SCHEMA,
    })


def rise_and_split_job(
    spark: SparkSession,
    lines: DataFrame,
    job_dir: str,
    interval: int = 10,
    threshold: float = 50.0,
    on_bad_number: str = "fail",
    processing_time: str | None = None,
) -> StreamJob:
    """Two branches over one parse of each batch: rise alerts on event time and
    a high/low split by temperature.

    The rise branch uses a reading only if its ts is at least the largest ts of
    the readings before it (watermark with no delay); timers fire once the
    watermark passes their deadline. Outputs: ``alert``, ``high`` and ``low``
    (every reading, late or not, exactly once in one of the two)."""
    log = JobLog(spark, f"{job_dir}/commits")
    outputs = {
        "alert": BatchOutput(spark, f"{job_dir}/alert", log),
        "high": BatchOutput(spark, f"{job_dir}/high", log),
        "low": BatchOutput(spark, f"{job_dir}/low", log),
    }
    timers = CarriedState(spark, f"{job_dir}/state/timers", alert_ops.RISE_STATE_SCHEMA, log)
    watermark = CarriedState(spark, f"{job_dir}/state/watermark", WATERMARK_STATE, log)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt, previous = _attempts(log, batch_id)
        readings = ingest.ingest_readings(batch, on_bad_number=on_bad_number).persist()
        used = None
        try:
            routed = routing.threshold_split(readings, threshold=threshold)
            for route in (routing.ROUTE_HIGH, routing.ROUTE_LOW):
                outputs[route].write(routed.where(F.col("route") == route).drop("route"), batch_id, attempt)
            before = _max_ts(watermark, batch_id, previous)
            marked = lateness.with_watermark(readings, ["seq"], "ts", 0, plan_chunks(readings, "seq"), _carry(before))
            used = (
                marked.where(F.col("watermark").isNull() | (F.col("ts") >= F.col("watermark")))
                .drop("watermark")
                .persist()
            )
            after = _advance(spark, watermark, batch_id, attempt, before, readings)
            carry = timers.before(batch_id, previous)
            end = F.lit(after).cast("bigint")
            found, state = alert_ops.rise_timers(used, interval, end, chunking=plan_chunks(used, "ts"), carry=carry)
            outputs["alert"].write(found, batch_id, attempt)
            timers.after(state, batch_id, attempt)
            log.commit(batch_id, attempt)
        finally:
            readings.unpersist()
            if used is not None:
                used.unpersist()

    query = _launch(lines, handle, job_dir, processing_time)
    return StreamJob(outputs, query, {
        "alert": "id string, armed_ts bigint, alert_ts bigint, message string",
        "high": READING_SCHEMA,
        "low": READING_SCHEMA,
    })


LIVE_RISE_STATE = "last_tp double, armed_at_ms bigint"
LIVE_RISE_ALERTS = "id string, armed_at timestamp, alert_at timestamp, message string"


def live_rise_alerts(readings: DataFrame, interval: int = 10) -> DataFrame:
    """The rise alert on the processing-time clock of a running stream: per
    sensor, a rise arms a timer of ``interval`` seconds of wall-clock time, a
    fall cancels it, and Spark's processing-time timeout fires it.

    Keyed state per sensor (last value, arming time) lives in the state store
    and survives restarts from the checkpoint. Each micro-batch's readings of a
    sensor are applied in ``seq`` order. Run it with a processing-time
    trigger: pending processing-time timeouts make Spark schedule batches
    without data, so an ``availableNow`` run would not end."""
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    interval_ms = interval * 1000
    prefix, suffix = alert_ops.RISE_MESSAGE_PREFIX, alert_ops.RISE_MESSAGE_SUFFIX

    def alert(sensor: str, armed_ms: int) -> dict:
        return {"id": sensor, "armed_at": pd.Timestamp(armed_ms, unit="ms", tz="UTC"),
                "alert_at": pd.Timestamp(armed_ms + interval_ms, unit="ms", tz="UTC"),
                "message": f"{prefix}{sensor}{suffix}"}

    def step(key, batches, state):
        (sensor,) = key
        last_tp, armed = state.get if state.exists else (None, None)
        out = []
        if state.hasTimedOut:
            if armed is not None:
                out.append(alert(sensor, armed))
            state.update((last_tp, None))
        else:
            now = state.getCurrentProcessingTimeMs()
            if armed is not None and now > armed + interval_ms:
                out.append(alert(sensor, armed))
                armed = None
            rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
            for tp in rows["tp"]:
                if last_tp is not None and tp == tp and last_tp == last_tp:
                    if tp > last_tp and armed is None:
                        armed = now
                    elif tp < last_tp:
                        armed = None
                last_tp = float(tp)
            state.update((last_tp, armed))
            if armed is not None:
                state.setTimeoutDuration(max(1, armed + interval_ms - now))
        yield pd.DataFrame(out, columns=["id", "armed_at", "alert_at", "message"])

    return readings.groupBy("id").applyInPandasWithState(
        step, LIVE_RISE_ALERTS, LIVE_RISE_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
