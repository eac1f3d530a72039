"""Session settings and the shared working folder of jobs.

Jobs that must cut lineage or keep streaming state write into the shared folder
that the cluster names in ``spark.checkpoint.dir``. It must be visible to every
executor (HDFS, S3, a shared mount); the library never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library relies on or benefits from.
RECOMMENDED_CONF = {
    # Times are epoch seconds rendered in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions and turn joins with a small measured side into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "eventlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings. ``conf`` adds
    or overrides settings (for example ``spark.checkpoint.dir``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder that every executor can reach"
        )
    return d.rstrip("/")


def new_job_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/eventlens/{job_name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new table in a folder of its own under the shared folder,
    with one output per value of ``partition_by``, and return the written table."""
    path = new_job_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
