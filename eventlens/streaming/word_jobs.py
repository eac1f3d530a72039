"""Streaming jobs over a feed of text lines ``(seq, received_at, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators import words
from eventlens.streaming.batches import BatchOutput, KeyedOutput
from eventlens.streaming.keyed_state import running_totals
from eventlens.streaming.sensor_jobs import StreamJob, _launch


def line_stream_ingest(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    line_col: str = "line",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write one row ``(seq, value)`` per incoming line, the text unchanged, to
    a Parquet output. The file sink records each committed batch in its own
    log, so a restart from the checkpoint repeats no line."""
    writer = (
        lines.select("seq", F.col(line_col).alias("value"))
        .writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def running_word_count_job(
    spark: SparkSession,
    lines: DataFrame,
    job_dir: str,
    processing_time: str | None = None,
) -> StreamJob:
    """Every token with its word's running total, continuing across batches
    and restarts. Output: ``counts`` ``(seq, pos, word, cnt)``."""
    counts = BatchOutput(spark, f"{job_dir}/counts")
    query = _launch(running_totals(words.tokenize_words(lines)), counts.write, job_dir, processing_time)
    return StreamJob({"counts": counts}, query, {"counts": "seq bigint, pos int, word string, cnt bigint"})


def word_count_upsert_job(
    spark: SparkSession,
    lines: DataFrame,
    job_dir: str,
    processing_time: str | None = None,
) -> StreamJob:
    """A table of word totals kept up to date by a streaming aggregation. Output:
    ``totals`` ``(word, cnt)``, keyed by word.

    Spark keeps the totals in its state store and hands each batch the new totals of the
    words in it, which replace the earlier ones. A retried batch hands over the same
    totals, so it never counts twice."""
    totals = KeyedOutput(spark, f"{job_dir}/totals", ["word"])
    query = _launch(words.word_count(words.tokenize_words(lines)), totals.write, job_dir, processing_time, "update")
    return StreamJob({"totals": totals}, query, {"totals": "word string, cnt bigint"})
