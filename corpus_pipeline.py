"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it leaves, which
are written before the next stage reads them. All but the last keep the columns of
``documents``; the mix adds ``copy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import corpus_table, free_names
from eventlens.llm.decontamination import leaked_items
from eventlens.llm.line_dedup import without_repeated_lines
from eventlens.llm.mixing import mix
from eventlens.llm.quality import quality_scores
from eventlens.llm.queries import MIN_QUALITY, trained_quality
from eventlens.llm.simhash_dedup import one_of_each_component
from eventlens.session import new_job_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    score = free_names(docs, "score")[0]
    return quality_scores(docs, trained_quality(spark, base_dir)).where(F.col(score) >= MIN_QUALITY).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier one has."""
    cleaned = without_repeated_lines(docs).select(docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id, or one without
    an id if none has any. Different texts that share an id, or have none, all stay."""
    return one_of_each_component(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a benchmark item. Texts are looked up by their hash, so that a
    leak takes no other document with it that has the same id, or none either."""
    leaked = free_names(docs, "leaked_text")[0]
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = leaked_items(texts, corpus_table(spark, base_dir, "benchmark")).select(F.col("doc_id").alias(leaked)).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == F.col(leaked), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for."""
    return mix(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. What each returns is written to a new folder
    under the shared checkpoint folder and read again."""
    out = new_job_dir(spark, "corpus-pipeline")
    docs = corpus_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
