"""Stretches of time in which a sensor sent nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scans import plan_chunks, previous_per_key


def sensor_outages(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Every silence of a sensor of more than ``limit`` seconds after a reading:
    ``(id, last_ts, resumed_ts, silent_s)``. ``resumed_ts`` is null if the sensor never
    came back; its silence then lasts to the largest ``ts`` of any sensor. ``silent_s``
    is null if the stretch is longer than a 64-bit number of seconds.

    Readings of one second count once, so the scan runs over one row per sensor and
    second, split along time."""
    seconds = readings.select("id", "ts").distinct()
    chunks = plan_chunks(seconds, "ts")
    ended = previous_per_key(seconds, ["id"], ["ts"], "ts", chunks, "last_ts").where("last_ts is not null")
    ended = ended.select("id", "last_ts", F.col("ts").alias("resumed_ts"))
    lasting = seconds.groupBy("id").agg(F.max("ts").alias("last_ts")).withColumn("resumed_ts", F.lit(None).cast("bigint"))
    silent = F.try_subtract(F.coalesce("resumed_ts", F.lit(chunks.high).cast("bigint")), F.col("last_ts"))
    return (
        ended.unionByName(lasting).withColumn("silent_s", silent)
        .where(F.col("silent_s").isNull() | (F.col("silent_s") > limit))
    )
