"""Running operators on streams: one output per arriving row, per-key state in RocksDB.

A step function ``step(state, rows) -> (state, out)`` receives one key's rows of a
micro-batch in arrival order and returns the new state and the output rows; the
state is any JSON-serialisable value kept in a ``ValueState``.  Rows of a key
must arrive in order across micro-batches (as a keyed topic partition delivers
them); within a batch they are sorted by the order column.
"""

from __future__ import annotations

import json
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StringType, StructField, StructType

from tidemill.operators.running import histogram_step, level_step, top3_step, ttl_histogram_step

_STATE = StructType([StructField("json", StringType())])


class KeyedStepProcessor(StatefulProcessor):
    """Applies a step function per key, keeping its state as JSON text."""

    def __init__(self, step: Callable, init: Callable[[], object], order: str,
                 encode: Callable = lambda s: s, decode: Callable = lambda s: s):
        self.step, self.init_state, self.order = step, init, order
        self.encode, self.decode = encode, decode

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", _STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        state = (self.decode(json.loads(self.state.get()[0])) if self.state.exists()
                 else self.init_state())
        state, out = self.step(state, batch)
        self.state.update((json.dumps(self.encode(state)),))
        if len(out):
            yield out

    def close(self) -> None:
        pass


def running_stream(df: DataFrame, key: str, order: str, step: Callable, schema: str,
                   init: Callable[[], object], encode: Callable = lambda s: s,
                   decode: Callable = lambda s: s) -> DataFrame:
    """Apply ``step`` per key over a stream (``Append`` output, no timers)."""
    return df.groupBy(key).transformWithStateInPandas(
        KeyedStepProcessor(step, init, order, encode, decode),
        StructType.fromDDL(schema), "Append", "None")


def _int_keys(d: dict) -> dict:
    return {int(k): v for k, v in d.items()}


# Ready-made running streams over decoded readings (``seq, id, ts, vc``).
def running_level_stream(readings: DataFrame) -> DataFrame:
    return running_stream(readings.select("seq", "id", "vc"), "id", "seq", level_step,
                          "seq bigint, id string, level bigint", lambda: {"sum": 0})


def running_top3_stream(readings: DataFrame) -> DataFrame:
    return running_stream(readings.select("seq", "id", "vc"), "id", "seq", top3_step,
                          "seq bigint, id string, top3 array<int>", list)


def running_histogram_stream(readings: DataFrame) -> DataFrame:
    return running_stream(readings.select("seq", "id", "vc"), "id", "seq", histogram_step,
                          "seq bigint, id string, counts map<int,bigint>", dict,
                          decode=_int_keys)


def ttl_histogram_stream(readings: DataFrame, ttl: int = 86400) -> DataFrame:
    return running_stream(readings.select("seq", "id", "ts", "vc"), "id", "seq",
                          ttl_histogram_step(ttl),
                          "seq bigint, id string, counts map<int,bigint>", dict,
                          decode=_int_keys)
