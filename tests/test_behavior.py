"""Behaviour-topic jobs against the reference SQL and golden cases."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from eventlens.operators import ingest, lateness, ranking, routing, windowed
from eventlens.operators.scans import plan_chunks
from eventlens.plans import behavior
from eventlens.plans import behavior_sql as B

PLANS = [
    (behavior.item_window_counts, B.ITEM_WINDOW_COUNTS),
    (behavior.item_window_top3, B.ITEM_WINDOW_TOP3),
    (behavior.item_window_reports, B.ITEM_WINDOW_REPORTS),
    (behavior.category_item_top3, B.CATEGORY_ITEM_TOP3),
    (behavior.category_top3, B.CATEGORY_TOP3),
    (behavior.late_views, B.LATE_VIEWS),
    (behavior.streamed_item_reports, B.STREAMED_ITEM_REPORTS),
]


@pytest.mark.parametrize("plan, sql", PLANS, ids=[p.__name__ for p, _ in PLANS])
def test_plan_matches_reference_sql(spark, table_set, plan, sql):
    assert diff(plan(spark, table_set), duck(table_set), sql) == ""


def _python_parse(value: bytes | None):
    """Brute-force parser of one record value, written independently."""
    if value is None:
        return "null_value", None
    text = bytes(value).decode("utf-8", "replace")
    fields = text.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if text == "":
        fields = [""]
    if len(fields) != 5:
        return "field_count", text

    def num(s, bits):
        t = s.strip(" \t\r")
        body = t[1:] if t[:1] in "+-" else t
        if not body or not body.isascii() or not body.isdigit():
            return None
        v = int(t)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    parsed = (num(fields[0], 64), num(fields[1], 64), num(fields[2], 32), fields[3], num(fields[4], 64))
    if None in (parsed[0], parsed[1], parsed[2], parsed[4]):
        return "bad_number", text
    return "ok", parsed


def test_parse_and_quarantine_match_brute_force(spark, table_set):
    records = behavior.behavior_records(spark, table_set)
    expected_ok, expected_bad = {}, {}
    for r in records.select("partition", "offset", "value").collect():
        kind, got = _python_parse(r.value)
        if kind == "ok":
            expected_ok[(r.partition, r.offset)] = got
        else:
            expected_bad[(r.partition, r.offset)] = (got, kind)
    parsed = {
        (r.partition, r.offset): (r.user_id, r.item_id, r.category_id, r.behavior, r.ts)
        for r in ingest.ingest_user_behavior(records, on_bad_number="drop").collect()
    }
    rejected = {(r.partition, r.offset): (r.value, r.reason) for r in ingest.behavior_line_quarantine(records).collect()}
    assert parsed == expected_ok
    assert rejected == expected_bad


def test_date_str_and_filter(spark):
    # Made-up records in the topic layout.
    values = ["10,1,7,pv,3600", "11,2,7,PV,3601", "12,3,7, pv,3602", "13,4,7,pv\t,3603", "14,5,7,pv,0"]
    rows = [(None, v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    parsed = ingest.ingest_user_behavior(records)
    assert {r.offset: r.date_str for r in parsed.collect()}[0] == "1970-01-01 01:00:00"
    assert sorted(r.offset for r in routing.filter_behavior(parsed).collect()) == [0, 4]


def _views(spark, lines):
    rows = [(None, line.encode(), "t", 0, i, None, 0) for i, line in enumerate(lines)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    return routing.filter_behavior(ingest.ingest_user_behavior(records, on_bad_number="drop"))


# Made-up behaviour values, one per record, in arrival order.
GOLDEN = [
    "10,1,7,pv,3600", "11,2,7,pv,3601", "11,2,7,pv,3602", "12,3,7,pv,3603", "12,3,7,buy,3604",
    "12,3,7,PV,3605", "too,short", "13,4,7,pv,3899", "13,4,7,pv,3900", "14,4,7,pv,3901", "15,5,7,buy,4201",
]


def test_hot_items_golden(spark):
    counts = windowed.sliding_window_count(_views(spark, GOLDEN), ["item_id"])
    ranked = ranking.window_top_n(counts, 3)
    top = {}
    for r in ranked.collect():
        top.setdefault(r.window_end, []).append((r.rnk, r.item_id, r.cnt))
    assert [(i, c) for _, i, c in sorted(top[3900000])] == [(2, 2), (1, 1), (3, 1)]
    assert [(i, c) for _, i, c in sorted(top[4200000])] == [(4, 3), (2, 2), (1, 1)]
    assert len(top) == 13 and [(i, c) for _, i, c in top[7500000]] == [(4, 2)]
    reports = {r.window_end: r.report for r in ranking.window_top_n_report(ranked).collect()}
    assert reports[3900000] == (
        "[窗口结束时间：1970-01-01 01:05:00]\n==>id:2\tcount:2\n==>id:1\tcount:1\n==>id:3\tcount:1")


def test_each_view_counts_in_twelve_windows(spark, table_set):
    views = behavior.page_views(spark, table_set)
    total = behavior.item_window_counts(spark, table_set).agg(F.sum("cnt")).first()[0]
    assert total == 12 * views.count()


def test_split_watermark_scan_over_arrival_order(spark, data_root):
    base = f"{data_root}/odd"
    parsed = behavior.arrival_ordered_behavior(behavior.behavior_records(spark, base)).cache()
    split = lateness.late_view_side_output(parsed, chunking=plan_chunks(parsed, "_arrival", rows_per_chunk=500))
    assert diff(split, duck(base), B.LATE_VIEWS) == ""
    parsed.unpersist()
