"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the mix.
Those expectations are summed along an order of the source's documents, one
random offset per source is added, and a document is emitted once for every
integer that its step crosses. The order runs from short to long documents, so
the emitted ones represent every length and the words taken stay near the target.

The running sum is split: documents are numbered inside groups of one source,
length class and hash bucket, and the sizes of the earlier groups are added. A
source that holds most of the corpus is spread over all its groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import broadcast_up_to, cut, free_names

WORD = r"[^\x20\x09-\x0D]+"
# Documents that are numbered in one task, about.
ROWS_PER_GROUP = 500_000
# Largest table of sources that is broadcast; beyond it the join shuffles.
MAX_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Per source (``source``, ``size`` rows in): its number in code-point order
    (null last), its ``source_size`` and its ``target``.

    ``weights`` repeat over the sources and share out the sum of all sizes. A
    target ends at ``max_repeats`` times its source's size; the excess goes to the
    others by weight until none is above. Filling the sources in the order in
    which they reach that end gives the same targets in one pass: the common level
    (words per unit of weight) is that of the first source that does not reach it.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    choices = F.array(*[F.lit(float(w)) for w in weights])
    number = F.row_number().over(by_name)
    per_source = per_source.withColumn("number", number).withColumn(
        "weight", F.element_at(choices, ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    )
    end = F.col("source_size") * float(max_repeats)
    filling = Window.orderBy("full_at", "number")
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = per_source.withColumn("full_at", end / F.col("weight"))
    before = F.coalesce(F.sum(end).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    filled = filled.withColumn("level", (F.sum("source_size").over(everything) - before) / open_weight)
    level = F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything)
    return filled.withColumn("common", level).select(
        "source", "number", "source_size", "documents",
        F.least(end, F.col("common") * F.col("weight")).alias("target"),
    )


def _offset(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("number")), F.lit(1 << 53)) / float(1 << 53)


def mixed_copies(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 1,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``,
    ``source``, ``size`` (words; null text: 0), ``source_size``, ``target`` (words
    of its source in the mix) and ``copies``. Equal input gives equal copies, also
    in another order or partitioning. Repeated rows are sampled each on its own; a
    null source is a source; one whose texts are all empty takes nothing.
    """
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = cut(docs.select("doc_id", "source", size.alias("size")))
    targets = cut(source_targets(sizes, weights, max_repeats))
    total = targets.agg(F.sum("documents")).first()[0] or 0
    buckets = max(1, -(-total // ROWS_PER_GROUP))
    small = broadcast_up_to(targets.withColumnRenamed("source", "its_source"), MAX_BROADCAST_SOURCES)
    rows = (
        sizes.join(small, F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("length_class", F.floor(F.log(F.col("size") + F.lit(1.0)) * 16).cast("int"))
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    )
    group = ["number", "length_class", "bucket"]
    inside = Window.partitionBy(*group).orderBy("size", F.xxhash64("doc_id"), "doc_id")
    earlier = Window.partitionBy("number").orderBy("length_class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select(
        *group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    rows = rows.withColumn("place", F.row_number().over(inside)).join(starts, group)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    upto = lambda place: F.floor(expected * place + _offset(seed))
    place = F.col("start") + F.col("place")
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", (upto(place) - upto(place - 1)).alias("copies")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mixed_copies`` says, with
    all its columns and ``copy`` (1, 2, ...; a free name if the table has one)."""
    key, copies, copy = free_names(docs, "mixed_id", "copies", "copy")
    # Ids may be missing or repeated; id and text together tell different rows apart.
    its_key = F.xxhash64(docs["doc_id"], docs["text"])
    taken = (
        mixed_copies(docs.select(its_key.alias("doc_id"), "text", "source"), **options)
        .groupBy(F.col("doc_id").alias(key), F.col("source").alias(f"{key}_source"), "size")
        .agg(F.sum("copies").alias(copies), F.count(F.lit(1)).alias(f"{copies}_rows"))
        .where(F.col(copies) > 0)
    )
    # Repeated rows share their copies evenly, as near as whole numbers allow.
    each = F.round(F.col(copies) / F.col(f"{copies}_rows")).cast("int")
    taken = taken.select(key, f"{key}_source", F.col("size").alias(f"{key}_size"), each.alias(copies))
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0))
    same = (
        (its_key == taken[key])
        & docs["source"].eqNullSafe(taken[f"{key}_source"])
        & (size == taken[f"{key}_size"])
    )
    return docs.join(taken.where(F.col(copies) > 0), same).select(
        *[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy)
    )
