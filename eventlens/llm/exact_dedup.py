"""Exact deduplication that a hot text cannot slow down.

Copies are combined in three steps, each comparing the full text beside its
digest: every task first folds the copies it has read into one row (Spark's
map-side aggregation), then the rows of one digest meet in salted groups, so
that even a text found in every task is spread over ``salts`` reducers, and last
the salt winners of each text are combined. What one reducer receives for one
text is bounded by the number of tasks, then by ``salts``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 64,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``keep_id``
    (smallest id with an equal text), ``group_size``, ``kept``, ``digest``.

    Texts are equal when identical after replacing each run of white space by one
    space. Null counts as empty; all empty texts are one group. Rows that repeat an
    id and its text count in ``group_size`` and share one answer. Null ids never
    win over an id; a group of null ids alone keeps all its rows. Other columns are
    ignored. The digest only routes rows: should two texts share one, the answer is
    looked up by the text as well.
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    rows = rows.select("doc_id", "text", digest(F.col("text")).alias("digest"))
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "text", "salt")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
    )
    winners = salted.groupBy("digest", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("size").alias("group_size")
    )
    by_digest = cut(winners.select("digest", "keep_id", "group_size"))
    shared = by_digest.groupBy("digest").count().where("count > 1").limit(1).count() > 0
    if shared:
        found = rows.join(winners, ["digest", "text"], "left")
    else:
        found = rows.select("doc_id", "digest").join(by_digest, "digest", "left")
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )
