"""Epoch times in other units than seconds, or before year 1, stop no job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions.formatting import utc_date_time
from eventlens.functions.windows import floor_div
from eventlens.operators.lateness import event_time_watermark
from eventlens.operators.ranking import window_top_n, window_top_n_report
from eventlens.operators.windowed import sliding_window_count

SECOND = 1_772_409_600


def test_dates_of_any_number(spark):
    cases = {s: dt.datetime.fromtimestamp(s, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") for s in (0, -1, SECOND + 86399, 951782400, 4107542400)}
    cases |= {-62135596801: "0001-12-31 23:59:59", 253402300800: "10000-01-01 00:00:00", None: None}
    rows = spark.createDataFrame([(s,) for s in [*cases, SECOND * 1000, 2**63 - 1, -(2**63)]], "s bigint")
    found = {r[0]: r[1] for r in rows.select("s", utc_date_time(F.col("s"))).collect()}
    assert {s: found[s] for s in cases} == cases
    assert found[SECOND * 1000].startswith("58") and found[2**63 - 1] and found[-(2**63)]


def test_dates_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 doesn't exist there on that day
        assert spark.range(1).select(utc_date_time(F.lit(1772937000))).first()[0] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_floor_division(spark):
    values = [-(2**63), -601, -600, -1, 0, 599, 600, 2**63 - 1]
    rows = spark.createDataFrame([(v,) for v in values], "x bigint").select("x", floor_div(F.col("x"), 600)).collect()
    assert all(q == x // 600 for x, q in rows)


@pytest.mark.parametrize("unit", [10**3, 10**6, 10**9])
def test_reports_of_other_rows_stay(spark, unit):
    views = spark.createDataFrame([(1, SECOND), (1, SECOND), (2, SECOND * unit)], "item_id bigint, ts bigint")
    reports = window_top_n_report(window_top_n(sliding_window_count(views), 3)).collect()
    assert len(reports) in (12, 24) and all(r["report"] for r in reports)
    assert sum("id:1\tcount:2" in r["report"] for r in reports) == 12


def test_event_time_beyond_timestamps_is_null(spark):
    readings = spark.createDataFrame([(1, "a", SECOND * 10**6, 1.0), (2, "a", SECOND, 1.0)], "seq bigint, id string, ts bigint, tp double")
    rows = event_time_watermark(readings).orderBy("seq").collect()
    assert rows[0]["event_time"] is None and rows[1]["watermark"] == SECOND * 10**6
