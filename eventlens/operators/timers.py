"""Timers that one event starts and later events leave alone, over sorted histories
of any length.

A rise starts a timer if none runs, so whether a rise starts one depends on all rises
before it. To keep a long history parallel, it is cut into chunks of time (see
``scans``) and read three times as a stream, a few numbers in memory:

1. each chunk notes how it would leave the timer for every way it could be entered.
   Only rises within one interval of its first can be the first to start a timer, so
   that is a short list;
2. the lists of a key are followed from chunk to chunk, which gives each chunk's true
   entry;
3. each chunk replays its rises from there.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scans import Chunking

LAST_TIME = 2**63 - 1
ROWS_PER_BATCH = 10_000


def chunk_exits(rises: Iterable[tuple], interval: int) -> Iterator[tuple]:
    """Sorted ``(key, chunk, run, time)`` to ``(key, chunk, run, start, deadline)``: the
    deadline left behind if ``start`` is the first rise to start a timer. ``start`` is
    None where a later run began in the chunk, as the entry doesn't matter then."""
    for (key, chunk), in_chunk in groupby(rises, itemgetter(0, 1)):
        runs = 0
        for run, in_run in groupby(in_chunk, itemgetter(2)):
            runs += 1
            timers: deque[tuple[int, list[int]]] = deque()  # deadline, starts that lead to it
            first = latest = None
            for *_, time in in_run:
                starts = []
                while timers and timers[0][0] < time:
                    starts += timers.popleft()[1]
                if first is None:
                    first = latest = time
                    starts.append(time)
                elif runs == 1 and latest < time and latest <= first + interval:
                    latest = time
                    starts.append(time)
                if starts:
                    timers.append((min(time + interval, LAST_TIME), starts))
        if runs > 1:
            yield key, chunk, run, None, timers[-1][0]
        else:
            for deadline, starts in timers:
                for start in starts:
                    yield key, chunk, run, start, deadline


def chunk_entries(exits: Iterable[tuple]) -> Iterator[tuple]:
    """Sorted rows of ``chunk_exits`` to ``(key, chunk, run, deadline)``: the timer that
    each chunk is entered with, and the key's last one with ``chunk`` None."""
    for key, of_key in groupby(exits, itemgetter(0)):
        run = deadline = None
        for chunk, of_chunk in groupby(of_key, itemgetter(1)):
            if deadline is not None:
                yield key, chunk, run, deadline
            for *_, its_run, start, left in of_chunk:
                if start is None or its_run != run or start > deadline:
                    run, deadline = its_run, left
                    break
        yield key, None, run, deadline


def started(rises: Iterable[tuple], interval: int) -> Iterator[tuple]:
    """Sorted ``(key, chunk, run, time, entry)`` to ``(key, run, deadline)`` of every
    timer started. A row without ``time`` comes first and holds the entry."""
    place = deadline = None
    for key, chunk, run, time, entry in rises:
        if (key, chunk, run) != place:
            place, deadline = (key, chunk, run), None
        if time is None:
            deadline = entry
        elif deadline is None or time > deadline:
            deadline = min(time + interval, LAST_TIME)
            yield key, run, deadline


def _streamed(df: DataFrame, step: Callable[[Iterable[tuple]], Iterator[tuple]], columns: list[str]) -> DataFrame:
    """``step`` over the rows of each partition. All columns but the key are numbers."""
    key, *numbers = columns
    schema = pa.schema([(key, pa.string()), *[(c, pa.int64()) for c in numbers]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = step(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while part := list(islice(found, ROWS_PER_BATCH)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    return df.mapInArrow(run, f"`{key}` string, " + ", ".join(f"`{c}` bigint" for c in numbers))


def run_timers(
    rises: DataFrame, key: str, run: str, time: str, interval: int, chunking: Chunking, carry: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Timers started by ``rises``, where a new ``run`` of a key stops its timer.

    Returns ``(timers, last)``, both ``(key, run, deadline)``: every timer, and each
    key's last one. ``carry``, of the same shape, holds timers that run already; they
    are among the timers returned."""
    placed = chunking.assign(rises, "_chunk").select(key, "_chunk", run, F.col(time).alias("_time"))
    by_chunk = placed.repartition(key, "_chunk").sortWithinPartitions(key, "_chunk", run, "_time")
    exits = _streamed(by_chunk, lambda rows: chunk_exits(rows, interval), [key, "_chunk", run, "_start", "deadline"])
    if carry is not None:
        before = carry.select(key, F.lit(-1).cast("bigint").alias("_chunk"), run,
                              F.lit(None).cast("bigint").alias("_start"), "deadline")
        exits = exits.unionByName(before)
    by_key = exits.repartition(key).sortWithinPartitions(key, "_chunk", "_start")
    entries = _streamed(by_key, chunk_entries, [key, "_chunk", run, "deadline"])
    replay = placed.withColumn("_entry", F.lit(None).cast("bigint")).unionByName(
        entries.where(F.col("_chunk").isNotNull())
        .select(key, "_chunk", run, F.lit(None).cast("bigint").alias("_time"), F.col("deadline").alias("_entry"))
    )
    replay = replay.repartition(key, "_chunk").sortWithinPartitions(key, "_chunk", run, "_time")
    timers = _streamed(replay, lambda rows: started(rows, interval), [key, run, "deadline"])
    if carry is not None:
        timers = timers.unionByName(carry.select(key, run, "deadline"))
    return timers, entries.where(F.col("_chunk").isNull()).drop("_chunk")
