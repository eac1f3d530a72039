"""Word tokens, totals, running totals and the most frequent words.

Tokens are split at each single whitespace character of the classic ``\\s``
class (space, tab, line feed, vertical tab, form feed, carriage return);
trailing empty tokens are dropped while leading and inner ones stay. Words are
compared exactly as written: no case folding, trimming or Unicode
normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import WHITESPACE, split_fields
from eventlens.operators.ranking import top_n
from eventlens.operators.scans import Chunking, plan_chunks, running_sum_per_key


def tokenize_words(lines: DataFrame, line_col: str = "line", order_col: str = "seq") -> DataFrame:
    """One row per token: ``(seq, pos, word, cnt)`` with ``pos`` the 0-based
    place of the token in its line and ``cnt`` 1. Row-local, no shuffle."""
    tokens = lines.select(
        F.col(order_col).alias("seq"),
        F.posexplode(split_fields(F.col(line_col), WHITESPACE)).alias("pos", "word"),
    )
    return tokens.select("seq", F.col("pos").cast("int").alias("pos"), "word", F.lit(1).cast("bigint").alias("cnt"))


def word_count(tokens: DataFrame) -> DataFrame:
    """Total tokens per distinct word: ``(word, cnt)``. The partial aggregate
    combines hot words on the map side before the shuffle."""
    return tokens.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words, ties by word in code-point order:
    ``(word, cnt, rnk)``. Each partition is cut to its local top ``n`` before
    the final ranking, so only ``n`` rows per partition meet in one task."""
    ranked = top_n(counts, [], [F.col("cnt").desc(), F.col("word").asc()], n)
    return ranked.select("word", "cnt", "rnk")


def word_running_count(
    tokens: DataFrame,
    chunking: Chunking | None = None,
    carry: DataFrame | None = None,
) -> DataFrame:
    """For every token, the number of tokens of the same word at or before it in
    ``(seq, pos)`` order: ``(seq, pos, word, cnt)``.

    The scan is split into ranges of ``seq`` so that a frequent word is spread
    over many tasks. ``carry`` (``word, total``) continues totals from earlier
    input."""
    if chunking is None:
        chunking = plan_chunks(tokens, "seq")
    running = running_sum_per_key(
        tokens, ["word"], ["seq", "pos"], F.col("cnt"), chunking, "_running", carry=carry, carry_col="total"
    )
    return running.select("seq", "pos", "word", F.col("_running").cast("bigint").alias("cnt"))
