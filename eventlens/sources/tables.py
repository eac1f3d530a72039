"""Readers for the raw feeds, batch and streaming, always with a fixed schema.

The feeds are stored as Parquet tables named ``<name>.parquet`` under one base
folder. A table may be a single file or a folder of files; both are read the
same way. Schemas are never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Row layout of a message-bus topic (the same columns a Kafka source yields).
BEHAVIOR_LOG = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
# Raw text lines, in arrival order.
SENSOR_LINES = "seq bigint, received_at timestamp, line string"
WORD_LINES = "seq bigint, received_at timestamp, line string"
# A keyed table in an external store and its feed of updates.
STORE_ROWS = "id bigint, value string, updated_at timestamp"
STORE_UPDATES = "seq bigint, id bigint, value string, sent_at timestamp"

SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG,
    "sensor_lines": SENSOR_LINES,
    "word_lines": WORD_LINES,
    "store_rows": STORE_ROWS,
    "store_updates": STORE_UPDATES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one feed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_path(path: str) -> str:
    """A glob that matches exactly ``path``. The file stream source needs a
    folder or a glob; a glob also covers a table stored as a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one feed table with its fixed schema. New files are
    taken in the order they appear; ``max_files_per_trigger`` bounds the size of
    each micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(base_dir, name)))


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landing folder of Parquet files with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
