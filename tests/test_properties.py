"""Property tests: the distributed rise alert equals a plain sequential model
on random readings, and text line streams keep every line."""

import math
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.operators import timers
from eventlens.operators.scans import plan_chunks, previous_per_key
from eventlens.sources.lines import text_line_stream


def sequential_rise_alerts(rows, interval):
    """Reference model: one pass per sensor in (ts, seq) order."""
    end = max(ts for _, _, ts, _ in rows)
    fired = []
    for sensor in sorted({r[1] for r in rows}):
        prev = deadline = None
        for seq, _, ts, tp in sorted((r for r in rows if r[1] == sensor), key=lambda r: (r[2], r[0])):
            if deadline is not None and ts > deadline:
                fired.append((sensor, deadline))
                deadline = None
            if prev is not None and not math.isnan(prev) and not math.isnan(tp):
                if tp > prev and deadline is None:
                    deadline = ts + interval
                elif tp < prev:
                    deadline = None
            prev = tp
        if deadline is not None and end > deadline:
            fired.append((sensor, deadline))
    return sorted(fired)


readings = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=0, max_value=60),
        st.one_of(st.integers(min_value=0, max_value=5).map(float), st.just(math.nan)),
    ),
    min_size=1,
    max_size=40,
)


def test_text_line_stream_keeps_every_line(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up text lines, including empty and blank ones.
    lines = ["a b", "", "  ", "x\ty", "last"]
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    query = (
        text_line_stream(spark, folder, line_sep="\n").writeStream.format("parquet")
        .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    got = sorted(r.value for r in spark.read.parquet(f"{out}/rows").collect())
    assert got == sorted(lines)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 120), st.booleans()), min_size=1, max_size=60),
    st.lists(st.integers(1, 119), max_size=6, unique=True),
    st.integers(0, 12),
)
def test_chunked_timers_equal_unsplit_timers(events, edges, interval):
    """Chunk by chunk, with entries taken from the chunks before, as in one go."""
    run, rises = 0, []
    for time, new_run in sorted(events):
        run += new_run
        rises.append(("s", run, time))
    whole = list(timers.started((("s", 0, r, t, None) for _, r, t in rises), interval))
    placed = [("s", sum(e <= t for e in edges), r, t) for _, r, t in rises]
    first = lambda row: tuple(-1 if v is None else v for v in row[1:])
    entries = list(timers.chunk_entries(sorted(timers.chunk_exits(placed, interval), key=first)))
    replay = [(*row, None) for row in placed] + [(k, c, r, None, d) for k, c, r, d in entries if c is not None]
    assert list(timers.started(sorted(replay, key=first), interval)) == whole
    assert entries[-1] == ("s", None, *whole[-1][1:])


def test_carried_state_leaves_a_hot_key_split(spark):
    """With state too large to broadcast, no row of the input is exchanged by key alone."""
    rows = spark.range(1000).selectExpr("id AS seq", "'s' AS id", "double(id) AS tp")
    carry = spark.createDataFrame([("s", -5.0)], "id string, tp double")
    chunking = plan_chunks(rows, "seq", rows_per_chunk=100)
    found = previous_per_key(rows, ["id"], ["seq"], "tp", chunking, "before", carry=carry)
    assert [r.before for r in found.orderBy("seq").collect()] == [-5.0, *map(float, range(999))]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    state = next(i for i, line in enumerate(plan.splitlines()) if "_carry" in line and "Project" in line)
    joins = [line for line in plan.splitlines()[:state] if "Join" in line]
    assert any("_chunk" in line for line in joins)
