"""How far users get through given steps in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scans import plan_chunks

STEPS = ("pv", "cart", "buy")
REACHED = "struct<steps:int,at:bigint>"


def _reached(steps: Column, at: Column) -> Column:
    return F.struct(steps.cast("int").alias("steps"), at.cast("bigint").alias("at"))


def conversion_funnel(records: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Per user who reached the first of ``steps``: ``(user_id, steps, reached_ts)``, how
    many they reached and when the last one. A step is reached at the first record with
    its behaviour that is not before the step before it; equal times count as in order.

    A user's history is cut into stretches of time. For each number of steps that a user
    may bring along, a stretch says how many they leave with, so stretches are worked out
    in parallel, and a user with a large part of all records keeps no task waiting."""
    number = F.coalesce(*[F.when(F.col("behavior") == step, i) for i, step in enumerate(steps)])
    events = records.select("user_id", "ts", number.alias("step")).where("step is not null")
    placed = plan_chunks(events, "ts").assign(events, "stretch")

    def passed(brought: Column, event: Column) -> Column:
        return F.transform(brought, lambda now: F.when(now["steps"] == event["step"], _reached(event["step"] + 1, event["ts"])).otherwise(now))

    start = F.array(*[_reached(F.lit(i), F.lit(None)) for i in range(len(steps))])
    stretches = placed.groupBy("user_id", "stretch").agg(
        F.aggregate(F.array_sort(F.collect_set(F.struct("ts", "step"))), start, passed).alias("left_with"))

    def went_on(now: Column, stretch: Column) -> Column:
        after = F.get(stretch["left_with"], now["steps"])  # null once all steps are done
        return F.when(after["steps"] > now["steps"], after).otherwise(now)

    every = F.array_sort(F.collect_list(F.struct("stretch", "left_with")))
    users = stretches.groupBy("user_id").agg(F.aggregate(every, _reached(F.lit(0), F.lit(None)), went_on).alias("end"))
    return users.where("end.steps > 0").select("user_id", "end.steps", F.col("end.at").alias("reached_ts"))


def users_per_step(funnel: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """How many users reached each step: ``(step, behavior, users)``."""
    names = F.array(*[F.lit(s) for s in steps])
    each = funnel.select(F.explode(F.sequence(F.lit(1), F.col("steps"))).alias("step"))
    return each.groupBy("step").agg(F.count(F.lit(1)).alias("users")).select("step", F.get(names, F.col("step") - 1).alias("behavior"), "users")
