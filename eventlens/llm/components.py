"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, as (``hi``, ``lo``), without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (``a``, ``b``; any order, repeats and loops allowed) to ``node``,
    ``root``: the smallest node that each linked node reaches, other than itself.
    Nodes that are their own root, or have no link, have no row.

    Stars are contracted in turns: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows, until nothing changes. The
    number of turns grows with the logarithm of the longest chain. Links stay in
    Spark and never outnumber the given ones.
    """
    now, before = cut(_ordered(links)), None
    state = lambda df: tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first())
    current = state(now)
    while current != before and current[0]:
        both = now.unionAll(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.where("other > node").join(least, "node").select(
            F.col("other").alias("a"), F.least("least", "node").alias("b")
        )
        big = _ordered(larger)
        least = big.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = big.join(least, "hi")
        small = smaller.select(F.col("lo").alias("a"), F.col("least").alias("b")).unionAll(least.toDF("a", "b"))
        now, before = cut(_ordered(small)), current
        current = state(now)
    return now.toDF("node", "root")
