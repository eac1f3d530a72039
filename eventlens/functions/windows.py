"""Event-time window arithmetic on epoch-second columns.

Windows are aligned to the epoch and half-open, ``[start, end)``. All maths is
exact 64-bit integer arithmetic, so it agrees with the window boundaries for
any representable time (floating-point division would not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(x: Column, step: int) -> Column:
    """``floor(x / step)`` for a positive integer ``step``, exactly."""
    below_zero = (x < 0) & (x % F.lit(step) != 0)
    return F.call_function("div", x, F.lit(step)) - F.when(below_zero, 1).otherwise(0)


def tumbling_end(ts: Column, size: int) -> Column:
    """End of the tumbling window of ``size`` seconds that holds ``ts``. It is null for
    the very last window, which ends beyond any 64-bit number."""
    return F.try_multiply(floor_div(ts, size) + 1, F.lit(size))


def is_open(window_end: Column, watermark: Column, lateness: int = 0) -> Column:
    """True while ``window_end`` plus ``lateness`` is greater than ``watermark``, and
    without a watermark. A window that ends beyond any 64-bit number stays open."""
    return F.coalesce(F.try_add(window_end, F.lit(lateness)) > watermark, F.lit(True))


def ends_by(window_end_ms: Column, seconds: int | None) -> Column:
    """True if a window ends at or before the time ``seconds``, false if that is None.
    Compared in seconds: any 64-bit time is allowed, though not all fit milliseconds."""
    return F.lit(False) if seconds is None else floor_div(window_end_ms, 1000) <= F.lit(seconds)


def ends_before(window_end_ms: Column, seconds: int | None) -> Column:
    """As :func:`ends_by`, without a window that ends at that very time."""
    return F.lit(False) if seconds is None else floor_div(window_end_ms, 1000) < F.lit(seconds)


def pane(ts: Column, slide: int) -> Column:
    """Index of the ``slide``-second pane that holds ``ts``. A sliding window of
    ``k`` panes ending at pane boundary ``(p + 1) * slide`` covers panes
    ``p - k + 1 .. p``."""
    return floor_div(ts, slide)


def sliding_window_count_per_row(size: int, slide: int) -> int:
    """How many sliding windows hold each row."""
    if size <= 0 or slide <= 0 or size % slide:
        raise ValueError("window size must be a positive multiple of the slide")
    return size // slide


def windows_ended_by(watermark: Column, ts: Column, size: int, slide: int) -> Column:
    """How many of the sliding windows holding ``ts`` end at or before
    ``watermark`` (0 when the watermark is null): those windows were already
    closed when a row with that watermark arrived."""
    k = sliding_window_count_per_row(size, slide)
    closed = floor_div(watermark, slide) - pane(ts, slide)
    return F.coalesce(F.least(F.greatest(closed, F.lit(0)), F.lit(k)), F.lit(0)).cast("int")
