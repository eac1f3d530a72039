"""Streaming jobs replayed in several micro-batches, with a restart midway,
must give the batch result over the whole feed."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from compare import diff, duck
from eventlens.operators import ingest
from eventlens.sources.tables import SCHEMAS, stream_folder
from eventlens.streaming import behavior_jobs, sensor_jobs, word_jobs
from eventlens.streaming.batches import BatchOutput, CarriedState, labelled_outputs_job
from eventlens.plans import behavior_sql as B
from eventlens.plans import sensors_sql as S
from eventlens.plans import words_sql as W

ORDER = {
    "sensor_lines": ["seq"],
    "word_lines": ["seq"],
    "behavior_log": ["timestamp", "partition", "offset"],
    "store_updates": ["seq"],
}


def land(table_path: str, name: str, pieces: int, folder: str) -> list[str]:
    """Cut a feed table into ``pieces`` files in arrival order, with rising
    modification times so that the file source takes them in that order."""
    table = pq.read_table(table_path).sort_by([(c, "ascending") for c in ORDER[name]])
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
        paths.append(path)
    return paths


class Replay:
    """A landing folder fed in two rounds: a job runs over the first files,
    stops, and runs again from its checkpoint after the rest arrive."""

    def __init__(self, data_root: str, name: str, pieces: int = 5, first_round: int = 2, tables: str = "sf0.001"):
        self.base = f"{data_root}/{tables}"
        self.name = name
        self.stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.files = land(f"{self.base}/{name}.parquet", name, pieces, self.stage)
        self.first_round = first_round

    def rounds(self):
        for group in (self.files[: self.first_round], self.files[self.first_round:]):
            for path in group:
                target = f"{self.landing}/{os.path.basename(path)}"
                os.link(path, target)
            yield

    def stream(self, spark):
        return stream_folder(spark, self.landing, SCHEMAS[self.name], max_files_per_trigger=1)


@pytest.fixture()
def job_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_jump_alert_job(spark, data_root, job_dir, tables):
    replay = Replay(data_root, "sensor_lines", tables=tables)
    for _ in replay.rounds():
        job = sensor_jobs.jump_alert_job(spark, replay.stream(spark), job_dir, on_bad_number="drop")
    con = duck(replay.base)
    assert diff(job.read("alert"), con, S.JUMP_ALERTS) == ""
    assert diff(job.read("data"), con, S.READINGS) == ""


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("lateness, sql", [(0, S.WINDOW_MINIMUM_ON_TIME), (60, S.WINDOW_MINIMUM_WITH_LATENESS)])
def test_window_min_job(spark, data_root, job_dir, lateness, sql, tables):
    replay = Replay(data_root, "sensor_lines", pieces=6, first_round=3, tables=tables)
    for _ in replay.rounds():
        job = sensor_jobs.window_min_job(spark, replay.stream(spark), job_dir, allowed_lateness=lateness,
                                         on_bad_number="drop")
    con = duck(replay.base)
    assert diff(job.read("window"), con, sql) == ""
    late = con.execute(f"SELECT count(*) FROM ({S.READINGS_BY_LATENESS}) WHERE route = 'late'").fetchone()[0]
    if lateness == 60:
        assert job.read("late").count() == late


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rise_and_split_job(spark, data_root, job_dir, tables):
    replay = Replay(data_root, "sensor_lines", pieces=4, tables=tables)
    for _ in replay.rounds():
        job = sensor_jobs.rise_and_split_job(spark, replay.stream(spark), job_dir, on_bad_number="drop")
    con = duck(replay.base)
    assert diff(job.read("alert"), con, S.STREAMED_RISE_ALERTS) == ""
    high = f"SELECT seq, id, ts, tp FROM ({S.ROUTED_READINGS}) WHERE route = 'high'"
    low = f"SELECT seq, id, ts, tp FROM ({S.ROUTED_READINGS}) WHERE route = 'low'"
    assert diff(job.read("high"), con, high) == ""
    assert diff(job.read("low"), con, low) == ""


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_word_jobs(spark, data_root, job_dir, tables):
    replay = Replay(data_root, "word_lines", tables=tables)
    for _ in replay.rounds():
        job = word_jobs.running_word_count_job(spark, replay.stream(spark), f"{job_dir}/running")
        totals = word_jobs.word_count_upsert_job(spark, replay.stream(spark), f"{job_dir}/upsert")
    con = duck(replay.base)
    assert diff(job.read("counts"), con, W.WORD_RUNNING_TOTALS) == ""
    assert diff(totals.read("totals"), con, W.WORD_TOTALS) == ""


def test_line_ingest_restart_repeats_nothing(spark, data_root, job_dir):
    replay = Replay(data_root, "word_lines")
    for _ in replay.rounds():
        word_jobs.line_stream_ingest(replay.stream(spark), f"{job_dir}/out", f"{job_dir}/checkpoint")
    out = spark.read.schema("seq bigint, value string").parquet(f"{job_dir}/out")
    assert diff(out, duck(replay.base), W.LINES) == ""


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_hot_items_job(spark, data_root, job_dir, tables):
    replay = Replay(data_root, "behavior_log", pieces=5, tables=tables)
    for _ in replay.rounds():
        job = behavior_jobs.hot_items_job(spark, replay.stream(spark), job_dir)
    con = duck(replay.base)
    assert diff(job.read("result"), con, B.STREAMED_ITEM_REPORTS) == ""
    assert diff(job.read("late"), con, B.LATE_VIEWS) == ""
    rows = {r[0]: r[1] for r in con.execute(B.LABELLED_OUTPUT_ROWS).fetchall()}
    assert {label: job.read(label).count() for label in ("data", "agg", "result")} == rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reports_survive_wrong_clocks(spark, data_root, job_dir, tables):
    replay = Replay(data_root, "behavior_log", pieces=3, first_round=1, tables=tables)
    for _ in replay.rounds():
        job = behavior_jobs.hot_items_job(spark, replay.stream(spark), job_dir, max_lead=60)
    assert diff(job.read("result"), duck(replay.base), B.REPORTS_DESPITE_WRONG_CLOCKS) == ""


def test_topic_copy_keeps_every_record(spark, data_root, job_dir):
    replay = Replay(data_root, "behavior_log", pieces=3, first_round=1)
    for _ in replay.rounds():
        behavior_jobs.topic_copy_job(replay.stream(spark), f"{job_dir}/out", f"{job_dir}/checkpoint")
    out = spark.read.parquet(f"{job_dir}/out").collect()
    source = pq.read_table(f"{replay.base}/behavior_log.parquet").to_pylist()
    expected = sorted(
        (r["partition"], r["offset"], None if r["value"] is None else r["value"].decode("utf-8", "replace"))
        for r in source
    )
    assert sorted((r.partition, r.offset, r.value) for r in out) == expected


def test_labelled_outputs_read_each_batch_once(spark, data_root, job_dir):
    replay = Replay(data_root, "sensor_lines", pieces=3, first_round=1)
    branches = {
        "readings": lambda batch: ingest.ingest_readings(batch, on_bad_number="drop"),
        "rejected": lambda batch: ingest.sensor_line_quarantine(batch),
    }
    for _ in replay.rounds():
        outputs, _ = labelled_outputs_job(spark, replay.stream(spark), job_dir, branches)
    con = duck(replay.base)
    assert diff(outputs["readings"].read(), con, S.READINGS) == ""
    assert diff(outputs["rejected"].read(), con, S.REJECTED_LINES) == ""


def test_live_rise_alert_fires_after_its_interval(spark, job_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = SCHEMAS["sensor_lines"]
    # Made-up lines: sensor a rises in the first file; b rises and falls.
    first = [(1, None, "a,1,1.0"), (2, None, "a,2,2.0"), (3, None, "b,1,1.0"), (4, None, "b,2,2.0"), (5, None, "b,3,0.5")]
    second = [(6, None, "a,3,2.0"), (7, None, "b,4,0.5")]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).toPandas().to_parquet(f"{landing}/part-{i}.parquet")
        os.utime(f"{landing}/part-{i}.parquet", (1_000_000 + i * 10, 1_000_000 + i * 10))
    readings = ingest.ingest_readings(stream_folder(spark, landing, schema, max_files_per_trigger=1))
    query = (
        sensor_jobs.live_rise_alerts(readings, interval=0)
        .writeStream.format("parquet").option("path", f"{job_dir}/out")
        .option("checkpointLocation", f"{job_dir}/checkpoint").trigger(processingTime="1 second").start()
    )
    try:
        # Processing-time timeouts keep the query running; stop once both
        # files have been read and written.
        deadline = time.time() + 120
        while time.time() < deadline and sum(p["numInputRows"] for p in query.recentProgress) < 7:
            time.sleep(0.5)
    finally:
        query.stop()
    got = spark.read.parquet(f"{job_dir}/out").collect()
    assert [(r.id, r.message) for r in got] == [("a", "传感器:a连续10秒上升")]
    assert got[0].alert_at >= got[0].armed_at


def test_retried_batch_replaces_its_earlier_attempt(spark, job_dir):
    first = spark.createDataFrame([(1,)], "x int")
    retry = spark.createDataFrame([(2,), (3,)], "x int")
    out = BatchOutput(spark, f"{job_dir}/out")
    out.write(first, 0)
    out.write(retry, 0)
    out.write(first, 1)
    assert sorted(r.x for r in out.read("x int").collect()) == [1, 2, 3]
    state = CarriedState(spark, f"{job_dir}/state", "x int")
    state.after(first, 0)
    state.after(retry, 0)
    assert sorted(r.x for r in state.before(1).collect()) == [2, 3]
    assert sorted(r.x for r in state.latest().collect()) == [2, 3]
    assert BatchOutput(spark, f"{job_dir}/never").read("x int").count() == 0


def test_a_committed_batch_without_its_folder_is_an_error(spark, job_dir):
    out = BatchOutput(spark, f"{job_dir}/out")
    out.write(spark.createDataFrame([(1,)], "x int"), 0)
    out.log.commit(1, "lost")
    with pytest.raises(AnalysisException):
        out.read("x int")


def test_jobs_without_any_valid_record_have_empty_outputs(spark, job_dir):
    # Made-up feeds in which no line and no record can be parsed.
    for name, row in (("sensor_lines", (1, None, "a,no time,no value")), ("behavior_log", (None, b"no event", "t", 0, 1, None, 0))):
        os.makedirs(f"{job_dir}/{name}")
        spark.createDataFrame([row], SCHEMAS[name]).coalesce(1).write.parquet(f"{job_dir}/{name}/first")
    lines = stream_folder(spark, f"{job_dir}/sensor_lines/first", SCHEMAS["sensor_lines"])
    records = stream_folder(spark, f"{job_dir}/behavior_log/first", SCHEMAS["behavior_log"])
    for job in (
        sensor_jobs.window_min_job(spark, lines, f"{job_dir}/windows", on_bad_number="drop"),
        behavior_jobs.hot_items_job(spark, records, f"{job_dir}/items"),
    ):
        assert [job.read(label).count() for label in job.outputs] == [0] * len(job.outputs)
