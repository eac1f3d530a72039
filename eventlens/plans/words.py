"""Batch jobs over the text feed (``word_lines``): tokens, totals, running
totals and the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import heavy_hitters, words
from eventlens.sources.tables import read_table


def word_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines")


def tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word token of every line."""
    return words.tokenize_words(word_lines(spark, base_dir))


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total tokens per distinct word."""
    return words.word_count(tokens(spark, base_dir))


def word_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token with its word's running total in arrival order."""
    return words.word_running_count(tokens(spark, base_dir))


def frequent_words(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words."""
    return words.top_words(word_totals(spark, base_dir), n)


def approx_frequent_words(
    spark: SparkSession, base_dir: str, share: float = 0.001, epsilon: float = 0.0001
) -> DataFrame:
    """Words above ``share`` of all tokens, with counts overestimated by at
    most ``epsilon`` of all tokens, from bounded per-task summaries."""
    return heavy_hitters.approx_frequent(tokens(spark, base_dir).select("word"), "word", "string", share, epsilon)
