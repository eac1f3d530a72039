"""What a stream remembers of each key, in Spark's own state store.

A micro-batch reads and writes the state of its own keys only. Within a batch, a key's
rows are put in order by two numbers each; how many there can be follows from the size of
the batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _doubles(values: list[float | None]) -> pd.array:
    """A column that tells NaN from null."""
    return pd.array(pa.array(values, pa.float64()), pd.ArrowDtype(pa.float64()))


class RunningTotal(StatefulProcessor):
    """The number of rows of a key up to and including each one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        places = pd.concat([part[["seq", "pos"]] for part in rows]).sort_values(["seq", "pos"])
        before = self.total.get()[0] if self.total.exists() else 0
        self.total.update((before + len(places),))
        yield pd.DataFrame({"seq": places["seq"], "pos": places["pos"], "word": key[0], "cnt": np.arange(len(places)) + before + 1})

    def close(self) -> None:
        pass


class PreviousValue(StatefulProcessor):
    """The value before each one of a key, null for its first."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "tp double")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        readings = pd.concat([part[["seq", "ts", "tp"]] for part in rows]).sort_values("seq")
        values = readings["tp"].to_list()
        before = self.last.get()[0] if self.last.exists() else None
        self.last.update((values[-1],))
        yield pd.DataFrame({
            "seq": readings["seq"], "id": key[0], "ts": readings["ts"],
            "tp": _doubles(values), "prev_tp": _doubles([before, *values[:-1]]),
        })

    def close(self) -> None:
        pass


def _with_state(rows: DataFrame, key: str, processor: StatefulProcessor, schema: str) -> DataFrame:
    # This kind of state needs the store on disk, which also suits many keys.
    rows.sparkSession.conf.set(STORE, ROCKS_DB)
    return rows.groupBy(key).transformWithStateInPandas(processor, schema, "Append", "None")


def running_totals(tokens: DataFrame) -> DataFrame:
    """A stream of ``(seq, pos, word)`` with each token's running total ``cnt``."""
    return _with_state(tokens.select("seq", "pos", "word"), "word", RunningTotal(), "seq bigint, pos int, word string, cnt bigint")


def with_previous(readings: DataFrame) -> DataFrame:
    """A stream of readings with ``prev_tp``, the sensor's reading before each one."""
    schema = "seq bigint, id string, ts bigint, tp double, prev_tp double"
    return _with_state(readings.select("seq", "id", "ts", "tp"), "id", PreviousValue(), schema)
