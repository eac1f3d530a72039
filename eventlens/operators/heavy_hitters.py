"""Approximate frequent items with a proven error bound, from mergeable
summaries.

Each map task counts the items of its own rows per group (per 5-minute pane,
say) and keeps only the ``k`` most frequent of each group, plus the group's
*residual*: the count of the first item it dropped. Every dropped item's count
is at most the residual, and ``k + 1`` items have at least that count, so the
residual is at most ``n / (k + 1)`` for a group of ``n`` rows. Only these
summaries are shuffled: ``k + 1`` rows per task and group, whatever the number of
distinct items.

Summaries merge by addition. An item's estimate over any set of summaries is
the sum of all their residuals plus, for each summary that kept the item, its
count there minus that summary's residual. So ``count <= estimate <= count +
sum(residuals) <= count + N / (k + 1)``; with ``k + 1 > 1 / epsilon`` the error is
below ``epsilon * N``. An item no summary kept has a count of at most the sum of
residuals.

A merged summary can be cut to ``k`` items in the same way: the next item's excess is
taken off theirs and added to the residual. The bound stays. Each summary has
``n >= sum(excess) + (k + 1) * residual``, and this holds for sums of summaries and
after each cut, which takes the same number off ``k + 1`` items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.windows import pane, sliding_window_count_per_row
from eventlens.operators.ranking import top_n


MERGE_FROM = 200_000  # counts that a task collects before it merges them


def capacity(epsilon: float) -> int:
    """Smallest ``k`` with ``k + 1 > 1 / epsilon``."""
    if not 0 < epsilon < 1:
        raise ValueError("epsilon must be in (0, 1)")
    return math.floor(1 / epsilon)


def local_summaries(
    rows: DataFrame,
    groups: Sequence[str],
    item: str,
    k: int,
    item_type: str,
    group_types: Sequence[str],
) -> DataFrame:
    """Per map task and group, a summary of item counts:
    ``(*groups, item, excess, residual, n)``.

    For each of the ``k`` most frequent items of the group there is a row with
    ``excess`` = its count minus the group's residual; one more row with a
    null item carries the group's ``residual`` and its row count ``n``.
    Counting runs in pandas over the task's Arrow batches, holding one counter
    per distinct ``(group, item)`` of the task."""
    groups = list(groups)
    schema = ", ".join(
        [f"{g} {t}" for g, t in zip(groups, group_types)]
        + [f"{item} {item_type}", "excess bigint", "residual bigint", "n bigint"]
    )
    keys = [*groups, item]
    columns = [*groups, item, "excess", "residual", "n"]

    def merged(parts: list[pd.Series]) -> pd.Series:
        return pd.concat(parts).groupby(level=keys, dropna=False, sort=False).sum()

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, waiting = [], 0
        for batch in batches:
            parts.append(batch.groupby(keys, dropna=False, sort=False).size())
            waiting += len(parts[-1])
            # Merged only when as much is new as is merged already, so that each count
            # is merged a few times, however many batches there are.
            if waiting > max(len(parts[0]), MERGE_FROM):
                parts, waiting = [merged(parts)], 0
        if not parts or not sum(map(len, parts)):
            return
        counts = merged(parts).rename("cnt").reset_index()
        counts = counts.sort_values([*groups, "cnt"], ascending=[True] * len(groups) + [False], kind="stable")
        rank = counts.groupby(groups, sort=False).cumcount()
        per_group = counts.groupby(groups, sort=False)["cnt"].sum().rename("n").to_frame()
        per_group["residual"] = counts[rank == k].set_index(groups)["cnt"].reindex(per_group.index).fillna(0)
        per_group = per_group.astype("int64").reset_index()
        kept = counts[rank < k].merge(per_group[[*groups, "residual"]], on=groups)
        kept = kept.assign(excess=kept["cnt"] - kept["residual"], residual=None, n=None)
        totals = per_group.assign(**{item: None, "excess": None})
        out = pd.concat([kept[columns], totals[columns]], ignore_index=True)
        for c in ("excess", "residual", "n"):
            out[c] = out[c].astype("Int64")
        yield out

    return rows.select(*groups, item).mapInPandas(summarise, schema)


def _largest(summaries: DataFrame, group: str, item: str, n: int) -> DataFrame:
    """Merge the summaries of each group and keep its ``n`` items of largest excess:
    ``(group, item, excess, residual, place)``. Place 0 is the row without an item."""
    merged = summaries.groupBy(group, item).agg(F.sum("excess").alias("excess"), F.sum("residual").alias("residual"))
    order = [F.col(item).isNotNull(), F.col("excess").desc(), F.col(item).asc()]
    return top_n(merged, [group], order, n + 1, "_n").withColumn("place", F.col("_n") - 1).drop("_n")


def approx_window_top_n(
    views: DataFrame,
    epsilon: float = 0.001,
    n: int = 3,
    item: str = "item_id",
    time_col: str = "ts",
    size: int = 3600,
    slide: int = 300,
) -> DataFrame:
    """Approximate top ``n`` items per sliding window: ``(window_end, item_id,
    est, rnk)`` with ``window_end`` in epoch milliseconds.

    For a window of ``N`` rows and an item of exact count ``c``: ``c <= est <=
    c + epsilon * N``, and no unlisted item's count exceeds a listed one's by
    more than ``epsilon * N``. Each window lists ``min(n, distinct items)``
    items, ranked by estimate (ties by smaller item).

    Summaries are per task and 5-minute pane. Those of a pane are merged and cut to ``k``
    items before they are fanned out to the windows that contain the pane."""
    windows = sliding_window_count_per_row(size, slide)
    k = max(capacity(epsilon), n)
    summaries = local_summaries(
        views.select(item, pane(F.col(time_col), slide).alias("_pane")), ["_pane"], item, k, "bigint", ["bigint"]
    )
    whole = Window.partitionBy("_pane")
    next_item = F.coalesce(F.max(F.when(F.col("place") == k + 1, F.col("excess"))).over(whole), F.lit(0))
    panes = _largest(summaries, "_pane", item, k + 1).withColumn("_cut", next_item).where(F.col("place") <= k)
    spread = panes.select(
        F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + F.lit(windows))).alias("_end"),
        item, (F.col("excess") - F.col("_cut")).alias("excess"), (F.col("residual") + F.col("_cut")).alias("residual"),
    )
    residual = F.max(F.when(F.col("place") == 0, F.col("residual"))).over(Window.partitionBy("_end"))
    return _largest(spread, "_end", item, n).withColumn("est", F.col("excess") + residual).where("place > 0").select(
        (F.col("_end") * F.lit(slide * 1000)).alias("window_end"), item, "est", F.col("place").cast("int").alias("rnk"))


def approx_frequent(
    rows: DataFrame,
    item: str,
    item_type: str,
    share: float = 0.001,
    epsilon: float = 0.0001,
) -> DataFrame:
    """Every item with a count of at least ``share`` of all rows, and none
    below ``share - epsilon``: ``(item, est)`` with ``c <= est <= c + epsilon
    * T`` for ``T`` rows.

    The summaries (at most ``k + 1`` rows per task) are checkpointed to the
    shared checkpoint folder, so they are computed once for both the totals
    and the estimates."""
    if not 0 < epsilon < share:
        raise ValueError("need 0 < epsilon < share")
    k = capacity(epsilon)
    summaries = local_summaries(rows.withColumn("_all", F.lit(0)), ["_all"], item, k, item_type, ["int"]).checkpoint()
    totals = summaries.where(F.col(item).isNull()).agg(
        F.coalesce(F.sum("residual"), F.lit(0)).alias("r"), F.coalesce(F.sum("n"), F.lit(0)).alias("t")
    ).first()
    estimates = (
        summaries.where(F.col(item).isNotNull())
        .groupBy(item).agg((F.sum("excess") + F.lit(totals["r"])).alias("est"))
    )
    return estimates.where(F.col("est") >= F.lit(share * totals["t"]))
