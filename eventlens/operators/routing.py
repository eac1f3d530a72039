"""Row filters and routes: keep one behaviour, split readings by a threshold.

Both are stateless predicates that Catalyst pushes towards the scan; neither
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE_HIGH = "high"
ROUTE_LOW = "low"


def filter_behavior(records: DataFrame, behavior: str = "pv", behavior_col: str = "behavior") -> DataFrame:
    """Rows whose behaviour equals ``behavior`` exactly: case-sensitive and
    untrimmed; a null behaviour never matches."""
    return records.where(F.col(behavior_col) == F.lit(behavior))


def above(value: Column, threshold: float) -> Column:
    """``value > threshold`` with NaN never above (Spark orders NaN above every
    number; a reading of NaN is not a high reading). Null is not above."""
    return F.coalesce(~F.isnan(value) & (value > F.lit(threshold)), F.lit(False))


def threshold_split(readings: DataFrame, value_col: str = "tp", threshold: float = 50.0) -> DataFrame:
    """Add ``route``: ``high`` when the value is above the threshold, else
    ``low`` (the threshold itself, NaN and -Infinity are low). The two routes
    partition the input."""
    route = F.when(above(F.col(value_col), threshold), F.lit(ROUTE_HIGH)).otherwise(F.lit(ROUTE_LOW))
    return readings.withColumn("route", route)


def write_routes(routed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the routes in one pass, each to its own output folder under
    ``path`` (``route=high`` and ``route=low``). By default ``path`` must not
    exist yet; pass ``mode="append"`` to add to earlier output."""
    routed.write.mode(mode).partitionBy("route").parquet(path)
