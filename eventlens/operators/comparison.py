"""Readings beside those of a reference sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scans import plan_chunks, running_max_before


def compare_with_reference(readings: DataFrame, reference: str) -> DataFrame:
    """Each reading of another sensor beside the latest one of ``reference`` at that time:
    ``(seq, id, ts, tp, ref_ts, ref_tp, diff)``. Of several reference readings of one
    second, the one that arrived last counts. The last three are null before the first.

    The latest reading is the largest one so far in time order, so one scan over all
    readings finds it. The scan is split along time and needs no join."""
    is_reference = F.col("id") == reference
    latest = F.when(is_reference, F.struct("ts", "seq", "tp"))
    rows = readings.select("seq", "id", "ts", "tp", (~is_reference).alias("_other"), latest.alias("_reference"))
    # Reference readings of a second come before the others of that second.
    found = running_max_before(rows, ["ts", "_other", "seq"], "_reference", plan_chunks(rows, "ts"), "_latest")
    return found.where("_other").select(
        "seq", "id", "ts", "tp", F.col("_latest.ts").alias("ref_ts"), F.col("_latest.tp").alias("ref_tp"),
        (F.col("tp") - F.col("_latest.tp")).alias("diff"),
    )
