"""What shop users did: traffic per hour, visits, and views before a purchase.

All take typed behaviour records (``user_id``, ``item_id``, ``behavior``, ``ts``)
and use the whole table, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.windows import floor_div
from eventlens.operators.scans import plan_chunks, previous_per_key, running_max_per_key, running_sum_per_key

VIEW, CART, PURCHASE = "pv", "cart", "buy"
PAIR = ("user_id", "item_id")


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Per hour with any record: ``(hour_start, page_views, visitors, buyers)``, the
    last two being distinct users who viewed and who bought. Records are first counted
    per hour, user and behaviour, so a busy hour is summed up from one row per user.
    ``hour_start`` is null for the first hour of 64-bit time, which starts before it."""
    kind = F.when(F.col("behavior").isin(VIEW, PURCHASE), F.col("behavior"))
    hour = F.try_multiply(floor_div(F.col("ts"), 3600), F.lit(3600)).alias("hour_start")
    users = records.groupBy(hour, "user_id", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    sum_where = lambda kind, what: F.coalesce(F.sum(F.when(F.col("kind") == kind, what)), F.lit(0)).cast("bigint")
    return users.groupBy("hour_start").agg(
        sum_where(VIEW, F.col("n")).alias("page_views"),
        sum_where(VIEW, F.lit(1)).alias("visitors"),
        sum_where(PURCHASE, F.lit(1)).alias("buyers"),
    )


def purchase_attribution(records: DataFrame) -> DataFrame:
    """Per purchase: its record (``partition``, ``offset``, ``user_id``, ``item_id``,
    ``ts``), how many ``views`` of the item by the same user it had up to its own
    second, and ``last_view_ts``, null without any.

    Views are first counted per second. The scan over a pair's seconds is split along
    time, so a user who views one item all day long keeps no task waiting."""
    pair = ["user_id", "item_id"]
    bought = F.col("behavior") == PURCHASE
    seconds = records.where(F.col("behavior").isin(VIEW, PURCHASE)).groupBy(*pair, "ts").agg(
        F.count_if(~bought).alias("n"), F.max(bought).alias("bought"))
    seconds = seconds.withColumn("viewed", F.when(F.col("n") > 0, F.col("ts")))
    chunks = plan_chunks(seconds, "ts")
    counted = running_sum_per_key(seconds, pair, ["ts"], F.col("n"), chunks, "views")
    counted = running_max_per_key(counted, pair, ["ts"], "viewed", chunks, "before")
    known = counted.where("bought").select(*pair, "ts", "views", F.coalesce("viewed", "before").alias("last_view_ts"))
    purchases = records.where(bought).select("partition", "offset", *pair, "ts")
    return purchases.join(known, [*pair, "ts"]).select("partition", "offset", *pair, "ts", "views", "last_view_ts")


def recent_views(purchases: DataFrame, views: DataFrame, lookback: int) -> DataFrame:
    """``purchases`` with how many ``views`` of the item the buyer had in the ``lookback``
    seconds up to each one, and ``last_view_ts``, null without any. ``views`` has one row
    per user, item and second, with their number ``n``.

    The views up to a purchase minus those before its lookback are the ones in between.
    So one running count answers all purchases, however many a user makes, and it is split
    along time like that of :func:`purchase_attribution`."""
    asked = purchases.select(*PAIR, "ts").distinct()
    # Most views are of items that the user doesn't buy; they need no counting.
    views = views.join(asked.select(*PAIR), [*PAIR], "left_semi")
    none = F.lit(None).cast("bigint")
    start = F.coalesce(F.try_subtract("ts", F.lit(lookback)), F.lit(-(2**63)))
    # At one second, the start of a lookback comes first, then views, then purchases.
    places = views.select(*PAIR, F.col("ts").alias("at"), F.lit(1).alias("kind"), "n", F.col("ts").alias("viewed"), none.alias("ts"))
    for at, kind in ((start, 0), (F.col("ts"), 2)):
        places = places.unionByName(asked.select(
            *PAIR, at.alias("at"), F.lit(kind).alias("kind"), F.lit(0).cast("bigint").alias("n"), none.alias("viewed"), "ts"))
    chunks = plan_chunks(places, "at")
    counted = running_sum_per_key(places, PAIR, ["at", "kind"], F.col("n"), chunks, "total")
    counted = running_max_per_key(counted, PAIR, ["at", "kind"], "viewed", chunks, "last")
    total_at = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("total")))
    known = counted.where(F.col("ts").isNotNull()).groupBy(*PAIR, "ts").agg(
        (total_at(2) - total_at(0)).alias("views"), F.max("last").alias("last"))
    return purchases.join(known, [*PAIR, "ts"]).select(
        "partition", "offset", *PAIR, "ts", "views", F.when(F.col("views") > 0, F.col("last")).alias("last_view_ts"))


def with_next_purchase(seconds: DataFrame) -> DataFrame:
    """``seconds`` (one row per user, item and second, ``bought`` or not) with
    ``next_purchase``: when the user next bought the item, that second included."""
    # The complement turns the order around and exists for every 64-bit number.
    turned = seconds.withColumn("_back", F.bitwise_not("ts")).withColumn("_bought", F.when(F.col("bought"), F.col("_back")))
    marked = running_max_per_key(turned, PAIR, ["_back"], "_bought", plan_chunks(turned, "_back"), "_later")
    return marked.withColumn("next_purchase", F.bitwise_not(F.greatest("_bought", "_later"))).drop("_back", "_bought", "_later")


def visitor_retention(records: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many came back later: ``(first_day,
    days_later, users, share)``. Days are UTC days since 1970; ``days_later`` 0 holds all.

    Records are first reduced to the days of each user, so a busy user weighs no more than
    the days on which they came."""
    days = records.select("user_id", floor_div(F.col("ts"), 86_400).alias("day")).distinct()
    # A user's first day is at hand wherever their days are, without another shuffle of records.
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    later = days.join(first, "user_id").groupBy("first_day", (F.col("day") - F.col("first_day")).alias("days_later")).agg(
        F.count(F.lit(1)).alias("users"))
    size = later.where("days_later = 0").select("first_day", F.col("users").alias("size"))
    return later.join(size, "first_day").select("first_day", "days_later", "users", (F.col("users") / F.col("size")).alias("share"))


def user_sessions(records: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's records split where more than ``gap`` seconds pass without one:
    ``(user_id, start_ts, end_ts, events, views, purchases, items)``.

    Sessions depend only on when a user was active, so the scan runs over one row per
    user and second. It is split along time, and a crawler that sends a large part of
    all records is spread over every chunk."""
    seconds = records.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    chunks = plan_chunks(seconds, "ts")
    seconds = previous_per_key(seconds, ["user_id"], ["ts"], "ts", chunks, "previous")
    starts = F.when(F.col("previous").isNull() | (F.coalesce(F.try_subtract("ts", "previous") > gap, F.lit(True))), 1).otherwise(0)
    numbered = running_sum_per_key(seconds, ["user_id"], ["ts"], starts, chunks, "session").select("user_id", "ts", "session")
    placed = records.select("user_id", "ts", "item_id", "behavior").join(numbered, ["user_id", "ts"])
    count_of = lambda kind: F.count(F.when(F.col("behavior") == kind, 1))
    per_item = placed.groupBy("user_id", "session", "item_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
        count_of(VIEW).alias("v"), count_of(PURCHASE).alias("p"),
    )
    return per_item.groupBy("user_id", "session").agg(
        F.min("first").alias("start_ts"), F.max("last").alias("end_ts"), F.sum("n").alias("events"),
        F.sum("v").alias("views"), F.sum("p").alias("purchases"), F.count(F.lit(1)).alias("items"),
    ).drop("session")
