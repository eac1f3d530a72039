"""Ordered scans that stay parallel: running maxima over a global order, and the
previous value or a running sum per key.

A plain ``Window.orderBy(...)`` with no partition moves every row into one task,
and ``Window.partitionBy(key)`` puts a hot key (a third of the rows, say) into
one task. Both are avoided by cutting the order into contiguous chunks:

1. each row gets ``chunk``, a monotone function of its order column, so every
   chunk is a contiguous range of the order;
2. the scan runs inside each ``(key, chunk)`` group, in parallel;
3. one summary row per ``(key, chunk)`` (its maximum, last value or count) is
   scanned over the chunks of each key. That table has at most
   ``keys x chunks`` rows and, per key, at most ``chunks`` rows;
4. the summary of the earlier chunks is joined back and combined with the
   in-chunk result.

Chunk boundaries come from one small aggregate over the order column: its row
count, range and an approximate quantile grid. Chunks hold about
``rows_per_chunk`` rows, at least as many chunks as the cluster runs tasks at once
(so small inputs still use every core) and fewer than ``max_chunks`` plus the
quantile grid size, so the per-chunk summary of a global scan has a proven bound
and is broadcast.
Boundaries follow the quantiles, so a burst that packs many rows into a narrow
range of the order is still cut into chunks of similar size; rows are assigned
to chunks by binary search over the boundaries (Spark ML's ``Bucketizer``).

Every result is exactly that of the unsplit window; ``carry`` arguments seed the
scan with the state of rows seen before (earlier micro-batches).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 2_000_000
# Upper bound on chunks, hence on the rows of a global scan's chunk summary.
MAX_CHUNKS = 100_000
# Quantiles computed per plan; finer chunks split each quantile range evenly.
QUANTILE_GRID = 1024


@dataclass(frozen=True)
class Chunking:
    """Maps an order column to contiguous chunks: chunk ``i`` holds the values
    in ``[splits[i], splits[i + 1])``."""

    column: str
    splits: tuple[float, ...]
    count: int
    high: int | None

    @property
    def chunks(self) -> int:
        return max(1, len(self.splits) - 1)

    def assign(self, df: DataFrame, out: str) -> DataFrame:
        """Add the chunk index ``out`` (bigint) to every row of ``df``."""
        if len(self.splits) < 3:
            return df.withColumn(out, F.lit(0).cast("bigint"))
        from pyspark.ml.feature import Bucketizer

        position = f"{out}_position"
        bucketizer = Bucketizer(splits=list(self.splits), inputCol=position, outputCol=out)
        placed = bucketizer.transform(df.withColumn(position, F.col(self.column).cast("double")))
        return placed.withColumn(out, F.col(out).cast("bigint")).drop(position)


def plan_chunks(
    df: DataFrame,
    order_col: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    max_chunks: int = MAX_CHUNKS,
    min_chunks: int | None = None,
) -> Chunking:
    """Pick chunk boundaries for ``order_col`` from its row count and
    approximate quantiles.

    ``min_chunks`` defaults to the session's default parallelism. Runs one
    aggregate job; its result (the quantile grid) has at most
    ``QUANTILE_GRID`` values."""
    probs = [i / QUANTILE_GRID for i in range(1, QUANTILE_GRID)]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(order_col).alias("lo"),
        F.max(order_col).alias("hi"),
        F.percentile_approx(order_col, probs, 10 * QUANTILE_GRID).alias("q"),
    ).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    if lo is None:
        return Chunking(order_col, (), 0, None)
    if min_chunks is None:
        min_chunks = df.sparkSession.sparkContext.defaultParallelism
    chunks = max(1, min(max_chunks, max(min_chunks, math.ceil(n / max(1, rows_per_chunk))), n))
    edges = sorted({float(lo), float(hi), *(float(v) for v in row["q"] or [])})
    if chunks == 1 or len(edges) == 1:
        return Chunking(order_col, (), int(n), int(hi))
    ranges = len(edges) - 1
    step = max(1, ranges // chunks)
    coarse = edges[::step]
    if coarse[-1] != edges[-1]:
        coarse.append(edges[-1])
    per_range = max(1, math.ceil(chunks / (len(coarse) - 1)))
    inner = {a + (b - a) * j / per_range for a, b in zip(coarse, coarse[1:]) for j in range(per_range)}
    splits = (-math.inf, *sorted(inner - {coarse[0]}), math.inf)
    return Chunking(order_col, splits, int(n), int(hi))


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in order]


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*_order(order)) if len(order) > 1 else F.col(order[0])


def _is_last(window) -> Column:
    """True on the last row of its window partition."""
    return F.lead(F.lit(1)).over(window).isNull()


def _join_back(local: DataFrame, summary: DataFrame, on: Sequence[str], broadcast: bool = False) -> DataFrame:
    """Left-join ``summary`` onto ``local`` by null-safe equality of ``on``.

    Null-safe equality keeps rows with a null key whole, and it infers no
    ``IS NOT NULL`` filter on one side only, so both sides keep the same
    subtree and Spark reuses the input's shuffle for the summary."""
    renamed = summary.select(*[F.col(c).alias(f"_on_{c}") for c in on],
                             *[c for c in summary.columns if c not in on])
    if broadcast:
        renamed = F.broadcast(renamed)
    condition = [local[c].eqNullSafe(renamed[f"_on_{c}"]) for c in on]
    return local.join(renamed, condition, "left").drop(*[f"_on_{c}" for c in on])


def running_max_before(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    chunking: Chunking,
    out: str,
    carry: Column | None = None,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly earlier in
    ``order`` (null for the first row), optionally also over ``carry``, a
    literal or scalar column holding the maximum seen before this input.

    ``order`` must be unique and ``chunking`` monotone in it. The per-chunk
    maxima are a plain aggregate, combined before it is exchanged, so the rows
    themselves are shuffled only once."""
    chunk = "_chunk"
    in_chunk = Window.partitionBy(chunk).orderBy(*_order(order))
    placed = chunking.assign(df, chunk)
    local = placed.withColumn("_local_max", F.max(value).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)))
    # One row per chunk: at most max_chunks rows, so the join below broadcasts it.
    earlier = Window.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    through = placed.groupBy(chunk).agg(F.max(value).alias("_through"))
    before = through.select(chunk, F.max("_through").over(earlier).alias("_before"))
    joined = _join_back(local, before, [chunk], broadcast=True)
    parts = [F.col("_local_max"), F.col("_before")]
    if carry is not None:
        parts.append(carry)
    return joined.withColumn(out, F.greatest(*parts)).drop(chunk, "_local_max", "_before")


def previous_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunking: Chunking,
    out: str,
    carry: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``
    (null for a key's first row). ``carry`` holds ``(*keys, value)``, the last
    value of each key before this input, and seeds each key's first row.

    Equals ``lag(value)`` over ``Window.partitionBy(keys).orderBy(order)``
    without putting a hot key into one task."""
    keys = list(keys)
    chunk = "_chunk"
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(*_order(order))
    local = (
        chunking.assign(df, chunk)
        .withColumn("_local_prev", F.lag(value).over(in_chunk))
        .withColumn("_first", F.row_number().over(in_chunk) == 1)
        .withColumn("_last", _is_last(in_chunk))
    )
    # The last value of each (key, chunk), and for each chunk that of the
    # key's previous chunk.
    over_chunks = Window.partitionBy(*keys).orderBy(chunk)
    prev_chunk = local.where("_last").select(
        *keys, chunk,
        F.lag(value).over(over_chunks).alias("_prev_chunk"),
        (F.row_number().over(over_chunks) == 1).alias("_first_chunk"),
    )
    if carry is not None:
        # The state joins the summary, which has one row per key and chunk, so that
        # the rows of a hot key never meet in one task.
        prev_chunk = _join_back(prev_chunk, carry.select(*keys, F.col(value).alias("_carry")), keys)
        seeded = F.when(F.col("_first_chunk"), F.col("_carry")).otherwise(F.col("_prev_chunk"))
        prev_chunk = prev_chunk.withColumn("_prev_chunk", seeded).drop("_carry")
    joined = _join_back(local, prev_chunk.drop("_first_chunk"), [*keys, chunk])
    result = F.when(F.col("_first"), F.col("_prev_chunk")).otherwise(F.col("_local_prev"))
    return joined.withColumn(out, result).drop(chunk, "_local_prev", "_first", "_last", "_prev_chunk")


def running_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunking: Chunking,
    out: str,
    carry: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the rows of the same key strictly
    earlier in ``order`` (null for a key's first row). ``carry`` holds
    ``(*keys, value)``, each key's maximum before this input."""
    keys = list(keys)
    chunk = "_chunk"
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(*_order(order))
    local = (
        chunking.assign(df, chunk)
        .withColumn("_local_max", F.max(value).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_through", F.max(value).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_last", _is_last(in_chunk))
    )
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = local.where("_last").select(*keys, chunk, F.max("_through").over(earlier).alias("_before"))
    if carry is not None:
        # Onto the summary, not the rows: see previous_per_key.
        before = _join_back(before, carry.select(*keys, F.col(value).alias("_carry")), keys)
        before = before.withColumn("_before", F.greatest("_before", "_carry")).drop("_carry")
    joined = _join_back(local, before, [*keys, chunk])
    return joined.withColumn(out, F.greatest("_local_max", "_before")).drop(
        chunk, "_local_max", "_through", "_last", "_before")


def running_sum_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    chunking: Chunking,
    out: str,
    carry: DataFrame | None = None,
    carry_col: str = "total",
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key up to and
    including this one in ``order``, plus ``carry`` (``(*keys, carry_col)``,
    each key's total before this input).

    Equals ``sum(value)`` over ``Window.partitionBy(keys).orderBy(order)
    .rowsBetween(unboundedPreceding, currentRow)`` without putting a hot key
    into one task."""
    keys = list(keys)
    chunk = "_chunk"
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(*_order(order))
    local = (
        chunking.assign(df, chunk)
        .withColumn("_v", value)
        .withColumn("_local_sum", F.sum("_v").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_last", _is_last(in_chunk))
    )
    # A chunk's total is the running sum on its last row.
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = local.where("_last").select(
        *keys, chunk, F.coalesce(F.sum("_local_sum").over(earlier), F.lit(0)).alias("_before"))
    if carry is not None:
        # Onto the summary, not the rows: see previous_per_key.
        before = _join_back(before, carry.select(*keys, F.col(carry_col).alias("_carry")), keys)
        seeded = F.col("_before") + F.coalesce(F.col("_carry"), F.lit(0))
        before = before.withColumn("_before", seeded).drop("_carry")
    joined = _join_back(local, before, [*keys, chunk])
    total = F.col("_local_sum") + F.col("_before")
    return joined.withColumn(out, total).drop(chunk, "_v", "_local_sum", "_last", "_before")
