"""Exactly-once building blocks for ``foreachBatch`` jobs.

A streaming job here is a file or topic stream whose micro-batches are handled
by a function of ``(batch_df, batch_id)``. Spark re-runs a batch with the same id
and the same input after a failure or a restart from the checkpoint. Nothing is
ever overwritten or deleted: each execution of a batch is an *attempt* with a
fresh id, every output and state write of the attempt goes to its own folder
``batch_id=<id>/attempt=<attempt>``, and when all of them have completed one
commit record is appended to the job's :class:`JobLog`. Readers take the latest
committed attempt of every batch, so a retried batch replaces its earlier
attempt, all outputs of a batch appear together, and a half-written attempt is
never seen.

* :class:`BatchOutput` appends each batch's rows to a Parquet table.
* :class:`KeyedOutput` is an output of revisions: each batch writes the rows it
  revises, and the table's current state is the latest revision per key.
* :class:`CarriedState` is state handed from one batch to the next (last values
  per key, open windows, running totals). Batch ``b`` reads the committed state
  of batch ``b - 1``. Writing the state also cuts the lineage, so it never grows
  with the number of batches.

Superseded attempts and old state versions stay on disk until a retention job
removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_COMMIT = "attempt string, committed_ns bigint"


class JobLog:
    """Commit records of a job's batches, partitioned by batch id so that
    finding one batch's committed attempt reads only that batch's records."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    def commit(self, batch_id: int, attempt: str) -> None:
        record = self.spark.createDataFrame([(attempt, time.time_ns())], _COMMIT)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/batch_id={batch_id}")

    def committed_attempt(self, batch_id: int) -> str | None:
        try:
            records = self.spark.read.schema(_COMMIT).parquet(f"{self.path}/batch_id={batch_id}")
        except AnalysisException:
            return None
        row = records.agg(F.max_by("attempt", "committed_ns").alias("attempt")).first()
        return None if row is None else row["attempt"]

    def committed(self) -> DataFrame | None:
        """``(batch_id, attempt)`` of the latest committed attempt per batch."""
        try:
            records = (
                self.spark.read.schema(f"{_COMMIT}, batch_id bigint")
                .option("basePath", self.path)
                .parquet(f"{self.path}/batch_id=*")
            )
        except AnalysisException:
            return None
        return records.groupBy("batch_id").agg(F.max_by("attempt", "committed_ns").alias("attempt"))


class BatchOutput:
    """An append-only output table written one micro-batch at a time.

    Writes of a job share the job's ``log`` and are committed together by the
    job, which writes every output in every batch, if only without rows; an output made without a log keeps its own and commits each write."""

    def __init__(self, spark: SparkSession, path: str, log: JobLog | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._own_log = log is None
        self.log = log or JobLog(spark, f"{self.path}/_commits")

    def folder(self, batch_id: int, attempt: str) -> str:
        return f"{self.path}/batch_id={batch_id}/attempt={attempt}"

    def write(self, df: DataFrame, batch_id: int, attempt: str | None = None) -> None:
        """Write ``df`` as part of ``attempt`` of ``batch_id``. Without an
        attempt, the write is its own attempt and commits at once."""
        own = attempt is None
        attempt = attempt or JobLog.new_attempt()
        df.write.mode("errorifexists").parquet(self.folder(batch_id, attempt))
        if own:
            self.log.commit(batch_id, attempt)

    def _revisions(self, schema: str | None) -> DataFrame:
        """Rows of the committed attempts, with ``batch_id``. Only their folders are
        read, and one that is missing is an error. The list has one entry per batch."""
        full = f"{schema}, batch_id bigint, attempt string" if schema else None
        latest = self.log.committed()
        folders = [] if latest is None else [self.folder(r["batch_id"], r["attempt"]) for r in latest.collect()]
        if not folders:
            if not schema:
                raise FileNotFoundError(f"no committed batch in {self.path}")
            return self.spark.createDataFrame([], full).drop("attempt")
        reader = self.spark.read.option("basePath", self.path)
        if full:
            reader = reader.schema(full)
        return reader.parquet(*folders).drop("attempt")

    def read(self, schema: str | None = None) -> DataFrame:
        """All committed rows (without the batch id). Give ``schema`` to read
        an output that no batch has written yet."""
        return self._revisions(schema).drop("batch_id")


class KeyedOutput(BatchOutput):
    """An output keyed by ``keys`` whose rows are revised over time."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], log: JobLog | None = None):
        super().__init__(spark, path, log)
        self.keys = list(keys)

    def read(self, schema: str | None = None) -> DataFrame:
        """The latest revision of every key."""
        revisions = self._revisions(schema)
        latest = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return (
            revisions.withColumn("_r", F.row_number().over(latest))
            .where("_r = 1")
            .drop("_r", "batch_id")
        )


class CarriedState:
    """State passed from each micro-batch to the next."""

    def __init__(self, spark: SparkSession, path: str, schema: str, log: JobLog | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.log = log or JobLog(spark, f"{self.path}/_commits")
        self._own_log = log is None

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def _folder(self, batch_id: int, attempt: str) -> str:
        return f"{self.path}/batch_id={batch_id}/attempt={attempt}"

    def before(self, batch_id: int, previous_attempt: str | None = None) -> DataFrame:
        """State as left by batch ``batch_id - 1`` (empty before batch 0).
        ``previous_attempt`` is that batch's committed attempt when the caller
        has already looked it up."""
        if batch_id == 0:
            return self._empty()
        attempt = previous_attempt or self.log.committed_attempt(batch_id - 1)
        if attempt is None:
            raise RuntimeError(f"no committed state of batch {batch_id - 1} in {self.path}")
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id - 1, attempt))

    def after(self, df: DataFrame, batch_id: int, attempt: str | None = None) -> DataFrame:
        """Store the state left by ``batch_id`` and return it read back.
        Without an attempt, the write is its own attempt and commits at once."""
        own = attempt is None
        attempt = attempt or JobLog.new_attempt()
        folder = self._folder(batch_id, attempt)
        df.write.mode("errorifexists").parquet(folder)
        if own:
            self.log.commit(batch_id, attempt)
        return self.spark.read.schema(self.schema).parquet(folder)

    def latest(self) -> DataFrame:
        """The state left by the last committed batch."""
        committed = self.log.committed()
        if committed is None:
            return self._empty()
        row = committed.orderBy(F.col("batch_id").desc()).first()
        if row is None:
            return self._empty()
        return self.spark.read.schema(self.schema).parquet(self._folder(int(row["batch_id"]), row["attempt"]))


def run_to_end(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, batch by batch, and wait for the end.
    A later call with the same checkpoint continues where this one stopped."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str = "1 minute",
    name: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start the job as a continuously running query, one micro-batch every
    ``processing_time``."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(processingTime=processing_time).start()


def labelled_outputs_job(
    spark: SparkSession,
    stream: DataFrame,
    job_dir: str,
    branches: dict[str, Callable[[DataFrame], DataFrame]],
    processing_time: str | None = None,
) -> tuple[dict[str, BatchOutput], StreamingQuery]:
    """Send several stages derived from one stream to labelled output tables
    in one query: each micro-batch is read once, cached, and every branch
    (a stateless ``DataFrame -> DataFrame`` function) writes its rows to the
    output named by its label. Stateful stages need their own job."""
    log = JobLog(spark, f"{job_dir}/commits")
    outputs = {label: BatchOutput(spark, f"{job_dir}/{label}", log) for label in branches}

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = log.new_attempt()
        shared = batch.persist()
        try:
            for label, branch in branches.items():
                outputs[label].write(branch(shared), batch_id, attempt)
            log.commit(batch_id, attempt)
        finally:
            shared.unpersist()

    checkpoint = f"{job_dir}/checkpoint"
    if processing_time:
        query = start(stream, handle, checkpoint, processing_time)
    else:
        query = run_to_end(stream, handle, checkpoint)
    return outputs, query
