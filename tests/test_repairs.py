"""Outages, repeated events, reports per partition and their corrections."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import diff, duck, rows_of_spark
from test_streaming import Replay

from eventlens.operators.outages import sensor_outages
from eventlens.plans import behavior, behavior_sql
from eventlens.sources.tables import SCHEMAS, stream_folder
from eventlens.streaming import behavior_jobs
from eventlens.streaming.batches import KeyedOutput


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_outages_at_the_ends_of_time(spark):
    rows = [("a", 100), ("a", 110), ("a", 110), ("a", 121), ("b", 140)]
    found = sensor_outages(spark.createDataFrame(rows, "id string, ts bigint"))
    assert sorted(map(tuple, found.collect())) == [("a", 110, 121, 11), ("a", 121, None, 19)]
    far = spark.createDataFrame([("a", -(2**63)), ("a", 2**63 - 1)], "id string, ts bigint")
    assert [tuple(r) for r in sensor_outages(far).collect()] == [("a", -(2**63), 2**63 - 1, None)]
    assert sensor_outages(far.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_events_are_written_once_over_batches_and_a_restart(spark, data_root, tables):
    replay, job_dir = Replay(data_root, "behavior_log", pieces=4, tables=tables), new_dir()
    for _ in replay.rounds():
        job = behavior_jobs.distinct_events_job(spark, replay.stream(spark), job_dir)
    parsed = behavior.behavior(spark, replay.base).select(*behavior_jobs.EVENT)
    found = rows_of_spark(job.read("events"))
    assert found == rows_of_spark(parsed.distinct())
    assert sum(found.values()) < parsed.count()


@pytest.mark.parametrize("fast_first", [True, False])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reports_do_not_depend_on_which_partition_is_read_first(spark, data_root, tables, fast_first):
    base, landing, job_dir = f"{data_root}/{tables}", new_dir(), new_dir()
    table = pq.read_table(f"{base}/behavior_log.parquet").sort_by([("partition", "ascending"), ("offset", "ascending")])
    partitions = sorted(set(table["partition"].to_pylist()), reverse=fast_first)
    # One partition is read to its end before the others start.
    first = pc.equal(table["partition"], partitions[0])
    rest = table.filter(pc.invert(first))
    pieces = [table.filter(first), rest.slice(0, len(rest) // 2), rest.slice(len(rest) // 2)]
    sending = behavior.behavior(spark, base).select("partition").distinct().count()
    for i, piece in enumerate(pieces):
        pq.write_table(piece, f"{landing}/part-{i}.parquet")
        os.utime(f"{landing}/part-{i}.parquet", (1_000_000 + i * 10, 1_000_000 + i * 10))
        if i != 1:
            stream = stream_folder(spark, landing, SCHEMAS["behavior_log"], max_files_per_trigger=1)
            job = behavior_jobs.hot_items_by_partition_job(spark, stream, job_dir, sending)
    assert diff(job.read("result"), duck(base), behavior_sql.REPORTS_BY_PARTITION) == ""


def test_corrected_reports_equal_the_full_ones(spark, table_set):
    reports = KeyedOutput(spark, new_dir(), ["window_end"])
    reports.write(behavior.streamed_item_reports(spark, table_set), 0)
    parsed = behavior.behavior(spark, table_set).persist()
    corrections = behavior_jobs.correct_reports(parsed, reports, 1)
    con = duck(table_set)
    assert diff(corrections, con, behavior_sql.REPORT_CORRECTIONS) == ""
    last = parsed.agg({"ts": "max"}).first()[0]
    full = f"SELECT * FROM ({behavior_sql.ITEM_WINDOW_REPORTS}) WHERE window_end < {last * 1000}"
    assert diff(reports.read(behavior_jobs.REPORT_SCHEMA), con, full) == ""
    assert behavior_jobs.correct_reports(parsed, reports, 2).count() == 0
    parsed.unpersist()
