"""Top-N per group and the text report of a window's ranking.

``row_number() <= n`` over ``Window.partitionBy(group)`` is planned by Spark as
a ``WindowGroupLimit``: each map task keeps only its local top ``n`` per group
before the shuffle, so a window holding millions of items ships ``n`` rows per
task, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.formatting import utc_date_time
from eventlens.functions.windows import floor_div

# Text of the window report: a header with the window end, then one line per
# ranked item. The header reads "window end time" (the colon is U+FF1A).
REPORT_HEADER = "[窗口结束时间："
REPORT_HEADER_END = "]"
REPORT_ITEM = "\n==>id:"
REPORT_COUNT = "\tcount:"


def top_n(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rnk",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them
    1..n (no gaps, no shared ranks). An empty ``group`` ranks globally; Spark
    still pre-limits each partition to ``n`` rows before the single final
    ranking task."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def window_top_n(counts: DataFrame, n: int = 3, key: str = "item_id", group: Sequence[str] = ("window_end",)) -> DataFrame:
    """Rank the keys of each window by ``cnt`` descending, ties by smaller key,
    and keep ranks 1..n: ``(*group, key, cnt, rnk)``."""
    if list(group) == ["window_end"]:
        counts = _contenders(counts, n, key)
    ranked = top_n(counts, list(group), [F.col("cnt").desc(), F.col(key).asc()], n)
    return ranked.select(*group, key, "cnt", "rnk")


def _contenders(counts: DataFrame, n: int, key: str) -> DataFrame:
    """``counts`` without most keys that can't be among the ``n`` first of their window, so
    that few rows are sorted.

    Keys are dealt into groups. The ``n``-th highest of the groups' best counts is reached
    by ``n`` keys at least; a key below it has no place. There is one such number per
    window."""
    dealt = F.pmod(F.xxhash64(key), F.lit(8 * n))
    best = counts.groupBy("window_end", dealt.alias("_group")).agg(F.max("cnt").alias("_best"))
    bars = best.groupBy(F.col("window_end").alias("_end")).agg(
        F.get(F.sort_array(F.collect_list("_best"), asc=False), F.lit(n - 1)).alias("_bar"))
    reached = counts.join(F.broadcast(bars.where("_bar > 1")), F.col("window_end") == F.col("_end"), "left")
    return reached.where("_bar IS NULL OR cnt >= _bar").select(counts.columns)


def report_text(window_end_ms: Column, ranked_items: Column) -> Column:
    """The report of one window: header with the window end (epoch ms)
    formatted in UTC, then one ``==>id:<item>\\tcount:<cnt>`` line per item of
    ``ranked_items``, an array of ``struct(rnk, item_id, cnt)``."""
    lines = F.transform(
        F.array_sort(ranked_items),
        lambda e: F.concat(F.lit(REPORT_ITEM), e["item_id"].cast("string"), F.lit(REPORT_COUNT), e["cnt"].cast("string")),
    )
    header = F.concat(F.lit(REPORT_HEADER), utc_date_time(floor_div(window_end_ms, 1000)), F.lit(REPORT_HEADER_END))
    return F.concat(header, F.array_join(lines, ""))


def window_top_n_report(ranked: DataFrame, key: str = "item_id") -> DataFrame:
    """Collapse each window's ranking into one report: ``(window_end, report)``.

    Groups hold at most ``n`` rows, and the input is already partitioned by
    ``window_end`` after ranking, so this adds no shuffle."""
    return ranked.groupBy("window_end").agg(
        report_text(
            F.col("window_end"),
            F.collect_list(F.struct("rnk", F.col(key).alias("item_id"), "cnt")),
        ).alias("report")
    )
