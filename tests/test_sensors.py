"""Sensor jobs against the reference SQL, golden cases and split scans."""

import math

import pytest
from pyspark.sql import functions as F

from compare import diff
from eventlens.operators import ingest, lateness, routing, windowed
from eventlens.operators.scans import plan_chunks
from eventlens.plans import sensors_sql as S


def test_bad_number_fails_by_default(spark):
    # Made-up lines: the second has a bad temperature.
    lines = spark.createDataFrame([(1, "a,1,2"), (2, "a,2,x")], "seq bigint, line string")
    with pytest.raises(Exception, match="bad number"):
        ingest.ingest_readings(lines).collect()
    assert ingest.ingest_readings(lines, on_bad_number="drop").count() == 1
    with pytest.raises(Exception, match="bad number"):
        ingest.ingest_readings_sentinel(lines).collect()


def test_sentinel_and_quarantine_cover_every_line(spark):
    lines = spark.createDataFrame(
        [(1, "a,1,2"), (2, "a,1,2,,"), (3, ",1,2"), (4, "a,1,"), (5, "a,1,2,3"), (6, ""), (7, "a,,2"), (8, "a,1.0,2")],
        "seq bigint, line string",
    )
    got = {r.seq: (r.id, r.ts, r.tp) for r in ingest.ingest_readings_sentinel(lines, on_bad_number="drop").collect()}
    assert got == {1: ("a", 1, 2.0), 2: ("a", 1, 2.0), 3: ("", 1, 2.0), 4: ("error", 0, 0.0),
                   5: ("error", 0, 0.0), 6: ("error", 0, 0.0)}
    reasons = {r.seq: r.reason for r in ingest.sensor_line_quarantine(lines).collect()}
    assert reasons == {4: "field_count", 5: "field_count", 6: "field_count", 7: "bad_number", 8: "bad_number"}


def _frame(spark, rows):
    """Readings made up for the tests: (seq, id, ts, tp)."""
    return spark.createDataFrame(rows, "seq bigint, id string, ts bigint, tp double")


def test_tumbling_min_takes_last_arrived_ts_and_nan(spark):
    rows = [(1, "s", 108, 5.0), (2, "s", 109, 6.0), (3, "s", 101, 1.0), (4, "s", 130, 9.0),
            (5, "t", 101, math.nan), (6, "t", 102, 1.0)]
    got = {(r.id, r.window_end): (r.ts, r.tp) for r in windowed.tumbling_min_last(_frame(spark, rows)).collect()}
    assert got[("s", 110)] == (101, 1.0)
    assert got[("s", 140)] == (130, 9.0)
    assert got[("t", 110)][0] == 102 and math.isnan(got[("t", 110)][1])


def test_threshold_split_routes(spark):
    rows = [(1, "s", 1, 50.1), (2, "s", 1, 50.0), (3, "s", 1, -3.0), (4, "s", 1, math.nan),
            (5, "s", 1, math.inf), (6, "s", 1, -math.inf)]
    got = {r.seq: r.route for r in routing.threshold_split(_frame(spark, rows)).collect()}
    assert got == {1: "high", 2: "low", 3: "low", 4: "low", 5: "high", 6: "low"}


def test_lateness_follows_earlier_arrivals(spark):
    rows = [(1, "s", 101, 5.0), (2, "s", 115, 6.0), (3, "s", 102, 1.0), (4, "s", 109, 0.0)]
    kept = [r.seq for r in lateness.late_row_drop(_frame(spark, rows)).orderBy("seq").collect()]
    assert kept == [1, 2]
    marks = {r.seq: r.watermark for r in lateness.event_time_watermark(_frame(spark, rows)).collect()}
    assert marks == {1: None, 2: 101, 3: 115, 4: 115}
    routes = {r.seq: r.route for r in lateness.late_side_output(_frame(spark, rows), lateness=60).collect()}
    assert set(routes.values()) == {"main"}
