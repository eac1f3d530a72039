"""Bounded edit distance as a Spark expression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.llm.common import let


def within_edits(longer: Column, shorter: Column, limit: int) -> Column:
    """Whether ``limit`` insertions, deletions or replacements of an element turn one
    array of strings (words or characters) into the other. ``longer`` has at least as
    many elements.

    Only a band of ``2 * limit + 1`` cells around the diagonal of the edit matrix can
    matter. A column of the band is held in two bit vectors (where the value rises and
    where it falls from one row to the next) and a step to the next column is a few
    operations on whole numbers. ``cost`` follows the diagonal; it never falls, so the
    rest is skipped once it is out of reach.
    """
    width, band = 2 * limit + 1, (1 << 2 * limit + 1) - 1
    state = F.struct(
        F.lit(band >> limit << limit).cast("bigint").alias("up"), F.lit(0).cast("bigint").alias("down"),
        F.lit(0).alias("cost"), F.lit(0).alias("at"),
    )

    def bits(x: Column) -> Column:
        return x.bitwiseAND(F.lit(band).cast("bigint"))

    def column(a: Column, s: Column, item: Column) -> Column:
        same = [
            F.when(F.get(a, s["at"] + (k - limit)) == item, F.lit(1 << k).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
            for k in range(width)
        ]
        equal = reduce(lambda x, y: x + y, same).bitwiseOR(s["down"])
        diagonal = bits((equal.bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"]).bitwiseOR(equal))

        def moved(d: Column) -> Column:
            fall = d.bitwiseAND(s["up"])
            rise = bits(s["down"].bitwiseOR(F.bitwise_not(d.bitwiseOR(s["up"]))))
            above = F.shiftright(d, 1)
            return F.struct(
                bits(fall.bitwiseOR(F.bitwise_not(rise.bitwiseOR(above)))).alias("up"),
                rise.bitwiseAND(above).alias("down"),
                (s["cost"] + F.when(d.bitwiseAND(F.lit(1 << limit).cast("bigint")) == 0, 1).otherwise(0)).alias("cost"),
                (s["at"] + 1).alias("at"),
            )

        return F.when(s["cost"] > 2 * limit, s).otherwise(let(diagonal, moved))

    def total(s: Column) -> Column:
        gap = F.size(longer) - F.size(shorter)
        part = lambda v: F.bit_count(
            F.shiftright(v, limit).bitwiseAND(F.element_at(F.array(*[F.lit((1 << g) - 1).cast("bigint") for g in range(limit + 1)]), gap + 1))
        )
        return s["cost"] + part(s["up"]) - part(s["down"])

    close = F.size(longer) - F.size(shorter) <= limit
    empty = F.size(shorter) == 0
    cost = let(longer, lambda a: F.aggregate(shorter, state, lambda s, c: column(a, s, c), total))
    return close & (empty | (cost <= limit))
