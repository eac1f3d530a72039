"""Text feeds as streams of lines.

A feed is either a landing folder of plain text files, where each line becomes
one row ``value`` (no order beyond the file order), or a Parquet feed table
``(seq, received_at, line)`` whose ``seq`` gives the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import stream_table


def text_line_stream(
    spark: SparkSession,
    folder: str,
    line_sep: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every line of the text files arriving in ``folder``: one row ``value``
    per line, the text unchanged. ``line_sep`` defaults to any of
    ``\\r``, ``\\r\\n`` and ``\\n``."""
    reader = spark.readStream
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def feed_line_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``(seq, value)`` for every line of a Parquet feed table, read as a
    stream in the order its files arrive."""
    return stream_table(spark, base_dir, name, max_files_per_trigger).select("seq", F.col("line").alias("value"))
