"""The corpus operators over the tables of one folder, with the settings in use.

Each function takes ``(spark, base_dir)``; the folder holds ``documents``, ``labels``,
``pages`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import corpus_table, held_out
from eventlens.llm.decontamination import leaked_items
from eventlens.llm.exact_dedup import exact_duplicates
from eventlens.llm.html_extraction import extract_main_text
from eventlens.llm.language_id import labelled_sample, predict_languages
from eventlens.llm.lexical_search import ranked_search
from eventlens.llm.line_dedup import without_repeated_lines
from eventlens.llm.merkle_manifest import RECORD, folded, merkle_manifest, record_digest, siblings
from eventlens.llm.mixing import mixed_copies
from eventlens.llm.neighbour_graph import nearest_vectors
from eventlens.llm.pii import PATTERNS, personal_data
from eventlens.llm.quality import ByteNetwork, quality_scores, train_on
from eventlens.llm.simhash_dedup import near_duplicates
from eventlens.llm.url_filter import Rule, judge_urls

URL_RULES = (
    Rule("com/", allow=True),
    Rule("example.com/en/", allow=False),
    Rule("www.example.com/en/", allow=True),
    Rule("net/es/", allow=False),
    Rule("net/fr/", allow=False),
)
MIN_QUALITY = 0.3


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL with its rule and verdict."""
    return judge_urls(corpus_table(spark, base_dir, "pages"), URL_RULES)


def trained_quality(spark: SparkSession, base_dir: str) -> ByteNetwork:
    """The quality network, trained without the labels held out for testing."""
    labels = corpus_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return train_on(corpus_table(spark, base_dir, "documents"), labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score and the label predicted from it."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return quality_scores(docs, trained_quality(spark, base_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= MIN_QUALITY, 1).otherwise(0).alias("predicted"),
    )


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    found = exact_duplicates(corpus_table(spark, base_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text."""
    return extract_main_text(corpus_table(spark, base_dir, "pages"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document the mix takes."""
    mixed = mixed_copies(corpus_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaked_items(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def cleaned_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without lines that the corpus has already."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).withColumn("n_removed", F.size("removed").cast("bigint"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts and places of personal data."""
    found = personal_data(corpus_table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned without the labels held out for testing."""
    docs = corpus_table(spark, base_dir, "documents")
    sample = labelled_sample(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, sample).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in the corpus' hash tree, and a check against the root. A
    fifth of the documents are checked with their text in lower case, as a trial: those
    must fail if that changes the text."""
    docs = corpus_table(spark, base_dir, "documents")
    lower = F.translate("text", ascii_uppercase, ascii_uppercase.lower())
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lower).otherwise(F.col("text"))
    docs = docs.withColumn("checked_leaf", record_digest([text if c == "text" else F.col(c) for c in RECORD]))
    return merkle_manifest(docs, keep=["checked_leaf"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings(F.col("path")), ""), 256).alias("proof_sha256"),
        folded(F.col("checked_leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked_search(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return nearest_vectors(corpus_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
