"""Event time, watermarks and late rows, with record-exact semantics.

The watermark a row sees on arrival is the largest event time among all rows
that arrived before it (any key), minus the allowed delay; the first row sees
none. A row joins a window only while that window is open: its end (plus any
allowed lateness) must be greater than the row's watermark. These rules give the
same answer however the input is cut into micro-batches, so the batch
functions here also serve the streaming jobs, with the watermark of earlier
batches passed as ``carry``.

The running maximum over the arrival order is a global scan; it is split into
order ranges (see :mod:`eventlens.operators.scans`) so that it never runs in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.windows import is_open, tumbling_end, windows_ended_by
from eventlens.operators.routing import filter_behavior
from eventlens.operators.scans import Chunking, plan_chunks, running_max_before
from eventlens.operators.windowed import FIVE_MINUTES, HOUR, tumbling_min_last

ROUTE_MAIN = "main"
ROUTE_LATE = "late"


# Seconds on either side of the epoch that fit a timestamp of microseconds.
MAX_TIMESTAMP_SECONDS = 2**63 // 10**6 - 1


def with_watermark(
    rows: DataFrame,
    order: Sequence[str] = ("seq",),
    time_col: str = "ts",
    delay: int = 0,
    chunking: Chunking | None = None,
    carry: Column | None = None,
    out: str = "watermark",
) -> DataFrame:
    """Add ``out``: the largest ``time_col`` among rows earlier in ``order``
    (and ``carry``, the largest time of earlier input), minus ``delay``
    seconds; null when nothing came before.

    ``chunking`` must be monotone in ``order``; by default it is planned on the
    first order column."""
    order = list(order)
    if chunking is None:
        chunking = plan_chunks(rows, order[0])
    marked = running_max_before(rows, order, time_col, chunking, "_max_before", carry=carry)
    delayed = F.when(F.col("_max_before").isNotNull(), F.coalesce(F.try_subtract(F.col("_max_before"), F.lit(delay)), F.lit(-(2**63))))
    return marked.withColumn(out, delayed).drop("_max_before")


def event_time_watermark(readings: DataFrame, delay: int = 0, chunking: Chunking | None = None) -> DataFrame:
    """Readings in ``seq`` order with ``event_time`` (``ts`` as a timestamp) and
    the ``watermark`` each one sees on arrival, in epoch seconds. ``event_time`` is
    null where ``ts`` is beyond what a timestamp can hold."""
    marked = with_watermark(readings, ["seq"], "ts", delay, chunking)
    return marked.select("seq", "id", "ts", "tp", F.timestamp_seconds(F.when(F.col("ts").between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), F.col("ts"))).alias("event_time"), "watermark")


def accepted(time_col: Column, watermark: Column, size: int, lateness: int = 0) -> Column:
    """True when the row's tumbling window is still open for it: window end plus
    ``lateness`` greater than its watermark (always true with no watermark)."""
    return is_open(tumbling_end(time_col, size), watermark, lateness)


def late_row_drop(readings: DataFrame, size: int = 10, delay: int = 0, chunking: Chunking | None = None) -> DataFrame:
    """Readings whose tumbling window had not closed when they arrived:
    ``(seq, id, ts, tp)``. An out-of-order reading whose window is still open is
    kept."""
    marked = with_watermark(readings, ["seq"], "ts", delay, chunking)
    return marked.where(accepted(F.col("ts"), F.col("watermark"), size)).select("seq", "id", "ts", "tp")


def late_side_output(
    readings: DataFrame,
    size: int = 10,
    delay: int = 0,
    lateness: int = 60,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Every reading with ``route``: ``late`` when its window end plus
    ``lateness`` is at most its watermark, else ``main``."""
    marked = with_watermark(readings, ["seq"], "ts", delay, chunking)
    route = F.when(accepted(F.col("ts"), F.col("watermark"), size, lateness), F.lit(ROUTE_MAIN)).otherwise(F.lit(ROUTE_LATE))
    return marked.select("seq", "id", "ts", "tp", route.alias("route"))


def windowed_min_with_lateness(
    readings: DataFrame,
    size: int = 10,
    delay: int = 0,
    lateness: int = 0,
    chunking: Chunking | None = None,
) -> DataFrame:
    """The per-sensor tumbling minimum over the readings each window accepted,
    for the windows that have fired by the end of input (window end at most the
    final watermark): ``(id, window_end, ts, tp)``.

    With ``lateness`` 0 a window takes readings until the watermark reaches its
    end; with ``lateness`` it also takes later readings until the watermark
    reaches end + lateness, and the result is the last revision."""
    if chunking is None:
        chunking = plan_chunks(readings, "seq")
    marked = with_watermark(readings, ["seq"], "ts", delay, chunking)
    kept = marked.where(accepted(F.col("ts"), F.col("watermark"), size, lateness))
    final_watermark = readings.agg(F.max("ts").alias("m")).first()["m"]
    windows = tumbling_min_last(kept, size=size)
    if final_watermark is None:
        return windows.limit(0)
    return windows.where(F.col("window_end") <= F.lit(max(final_watermark - delay, -(2**63))))


ARRIVAL_ORDER = ("_arrival", "partition", "offset")


def with_arrival_order(records: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add ``_arrival``, the record time in microseconds, so that records can
    be ordered by ``(_arrival, partition, offset)``."""
    return records.withColumn("_arrival", F.unix_micros(F.col(time_col)))


def late_view_side_output(
    behavior: DataFrame,
    size: int = HOUR,
    slide: int = FIVE_MINUTES,
    delay: int = 0,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Page views that arrived after some of their sliding windows had closed:
    ``(partition, offset, item_id, ts, watermark, late_windows)``, where
    ``late_windows`` (1 to 12) counts the windows that ended at or before the
    view's watermark; at 12 the view counted nowhere.

    ``behavior`` holds parsed records with ``_arrival`` (see
    :func:`with_arrival_order`); the watermark counts every behaviour."""
    if chunking is None:
        chunking = plan_chunks(behavior, "_arrival")
    marked = with_watermark(behavior, ARRIVAL_ORDER, "ts", delay, chunking)
    views = filter_behavior(marked)
    late = windows_ended_by(F.col("watermark"), F.col("ts"), size, slide)
    return (
        views.select("partition", "offset", "item_id", "ts", "watermark", late.alias("late_windows"))
        .where(F.col("late_windows") >= 1)
    )
