"""Event-time window aggregates: sliding counts and tumbling minima.

Sliding counts are computed pane first: views are counted per
``(key, 5-minute pane)`` with a map-side partial aggregate, so a hot key
collapses to one row per pane and map task before the shuffle. A key's count
changes only where one of its panes enters or leaves the window, so it is kept
as stretches of windows with the same count. Single windows are written out
last, where the stretches are: they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.windows import floor_div, pane, sliding_window_count_per_row, tumbling_end

HOUR = 3600
FIVE_MINUTES = 300


def sliding_window_count(
    rows: DataFrame,
    keys: Sequence[str] = ("item_id",),
    time_col: str = "ts",
    size: int = HOUR,
    slide: int = FIVE_MINUTES,
    first_window: Column | None = None,
) -> DataFrame:
    """Count rows per key in windows of ``size`` seconds sliding by ``slide``:
    ``(*keys, window_end, cnt)`` with ``window_end`` in epoch milliseconds.

    A row at ``ts`` lands in the windows whose ends are the multiples of
    ``slide`` in ``(ts, ts + size]``. ``first_window`` (a 0-based column, 0 by
    default) skips that row's earliest windows, for rows that arrived after
    those windows had closed."""
    return each_window(window_stretches(rows, keys, time_col, size, slide, first_window), slide)


def window_stretches(
    rows: DataFrame,
    keys: Sequence[str] = ("item_id",),
    time_col: str = "ts",
    size: int = HOUR,
    slide: int = FIVE_MINUTES,
    first_window: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """The counts of :func:`sliding_window_count` as stretches of successive windows in
    which a key has the same count: ``(*keys, _first, _next, cnt)``, from the window that
    ends at pane ``_first`` up to the one before ``_next``. There are at most two per key
    and pane. ``earlier`` counts, ``(*keys, window_end, cnt)``, are added."""
    keys = list(keys)
    k = sliding_window_count_per_row(size, slide)
    skip = first_window if first_window is not None else F.lit(0)
    panes = (
        rows.select(*keys, pane(F.col(time_col), slide).alias("_pane"), skip.alias("_skip"))
        .where(F.col("_skip") < F.lit(k))
        .groupBy(*keys, "_pane", "_skip")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Pane p is in the windows ending at panes p + 1 .. p + k.
    counts = panes.select(
        *keys, (F.col("_pane") + F.col("_skip") + 1).alias("_from"), (F.col("_pane") + F.lit(k + 1)).alias("_to"), "_n")
    if earlier is not None:
        end = floor_div(F.col("window_end"), slide * 1000)
        counts = counts.unionByName(earlier.select(*keys, end.alias("_from"), (end + 1).alias("_to"), F.col("cnt").alias("_n")))
    # With a number of partitions given, Spark doesn't merge small ones into as few as there
    # are cores, which would then sort all counts at once and spill them.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes = counts.repartition(partitions, *keys).select(*keys, F.inline(F.array(
        F.struct(F.col("_from").alias("_first"), F.col("_n").alias("_change")),
        F.struct(F.col("_to").alias("_first"), (-F.col("_n")).alias("_change")),
    )))
    along = Window.partitionBy(*keys).orderBy("_first")
    return changes.select(
        *keys, "_first", F.lead("_first").over(along).alias("_next"),
        F.sum("_change").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cnt"),
    ).where("_next > _first AND cnt > 0")


def each_window(stretches: DataFrame, slide: int = FIVE_MINUTES) -> DataFrame:
    """A row per window of :func:`window_stretches`: ``(*keys, window_end, cnt)``."""
    keys = [c for c in stretches.columns if c not in ("_first", "_next", "cnt")]
    ends = stretches.select(*keys, F.explode(F.sequence(F.col("_first"), F.col("_next") - 1)).alias("_end_pane"), "cnt")
    # A time so far off that its window's end in milliseconds is no 64-bit number
    # (epoch nanoseconds, say) has no window; it must not stop the others.
    return ends.select(
        *keys, F.try_multiply(F.col("_end_pane"), F.lit(slide * 1000)).alias("window_end"), "cnt"
    ).where("window_end is not null")


def min_with_nan(value: Column) -> Column:
    """Aggregate minimum that is NaN when any value is NaN (Spark's ``min``
    orders NaN above every number and so skips it)."""
    return F.when(F.max(F.isnan(value)), F.lit(float("nan"))).otherwise(F.min(value))


def tumbling_min_last(
    readings: DataFrame,
    key: str = "id",
    time_col: str = "ts",
    value_col: str = "tp",
    order_col: str = "seq",
    size: int = 10,
) -> DataFrame:
    """Per key and tumbling window of ``size`` seconds: ``(key, window_end, ts,
    tp)`` with ``window_end`` in epoch seconds, ``ts`` of the last-arrived row
    (largest ``order_col``) and ``tp`` the minimum value, NaN if any is NaN.

    Every aggregate is partial-aggregatable, so a hot key is pre-aggregated on
    the map side."""
    return (
        readings.groupBy(F.col(key), tumbling_end(F.col(time_col), size).alias("window_end"))
        .agg(
            F.max_by(F.col(time_col), F.col(order_col)).alias(time_col),
            min_with_nan(F.col(value_col)).alias(value_col),
        )
    )


VISITOR_SKETCH = 16  # log2 of a sketch's registers: a standard error of 0.4 %


def sliding_unique_visitors(views: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """About how many distinct users each sliding window has: ``(window_end, est)``, with
    ``window_end`` in epoch milliseconds. Small numbers are exact but for hash collisions.

    Users are kept in one sketch per pane of ``slide`` seconds, and sketches of the panes
    of a window are merged. So no list of users is ever sent, and a view is looked at once
    rather than once per window."""
    k = sliding_window_count_per_row(size, slide)
    panes = views.groupBy(pane(F.col("ts"), slide).alias("_pane")).agg(F.hll_sketch_agg("user_id", F.lit(VISITOR_SKETCH)).alias("_users"))
    ends = panes.select(F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + k)).alias("_end"), "_users")
    merged = ends.groupBy("_end").agg(F.hll_sketch_estimate(F.hll_union_agg("_users")).alias("est"))
    return merged.select(F.try_multiply("_end", F.lit(slide * 1000)).alias("window_end"), "est").where("window_end is not null")
