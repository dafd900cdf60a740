"""A user step function over per-key state, run on a stream across micro-batches and restarts.

The state of each key lives in Spark's state store, so a restart on the same
folder continues from it and a replayed batch starts from the same state.
"""

from __future__ import annotations

import heapq
import json
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

import tributary
from tributary.session import ensure_python_package
from tributary.streaming.runner import run_until_drained

STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Rows of a key that are put in order in memory; more are sorted in runs of this size, which wait in temporary files.
SORTED_ROWS = 100_000
#: Rows that are sorted without a frame, read from a file or put out at once.
STEP_ROWS = 500


def _unpacked(frames: Iterable[pd.DataFrame]) -> Iterator[dict]:
    for frame in frames:
        names = list(frame)
        yield from (dict(zip(names, row)) for row in zip(*(column for _, column in frame.items())))


def _stored(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``frame`` written to a temporary file, and read from there piece by piece."""
    table = pa.Table.from_pandas(frame, preserve_index=False)
    file = tempfile.TemporaryFile()
    with pa.ipc.new_stream(file, table.schema) as out:
        out.write_table(table, max_chunksize=STEP_ROWS)
    file.seek(0)
    return (pa.Table.from_batches([batch]).to_pandas() for batch in pa.ipc.open_stream(file))


def in_order(frames: Iterator[pd.DataFrame], order: list[str], limit: int = SORTED_ROWS) -> Iterator[dict]:
    """All rows of ``frames`` by ``order``, nulls last, with about ``limit`` of them in memory."""
    def place(row: dict) -> list[tuple]:
        return [(True, None) if pd.isna(row[c]) else (False, row[c]) for c in order]

    runs, held, size = [], [], 0
    for frame in frames:
        if held and size + len(frame) > limit:
            runs.append(_stored(pd.concat(held).sort_values(order)))
            held, size = [], 0
        held.append(frame)
        size += len(frame)
    # Most keys have few rows in a micro-batch, for which joining and sorting frames costs more than sorting the rows.
    last = sorted(_unpacked(held), key=place) if size <= STEP_ROWS else _unpacked([pd.concat(held).sort_values(order)])
    return heapq.merge(*map(_unpacked, runs), last, key=place) if runs else iter(last)


class KeyedSteps(StatefulProcessor):
    """Calls ``step(row, state) -> (outputs, state)`` for each row of a key, in ``order`` within the micro-batch."""

    def __init__(self, step: Callable, order: list[str], names: list[str]):
        self.step, self.order, self.names = step, order, names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState("state", "state string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = self.saved.get()
        state = None if before is None else json.loads(before[0])
        outputs = []
        for row in in_order(rows, self.order):
            emitted, state = self.step(row, state)
            outputs += emitted
            if len(outputs) >= STEP_ROWS:
                yield self._frame(outputs)
                outputs = []
        self.saved.update((json.dumps(state),))
        if outputs:
            yield self._frame(outputs)

    def _frame(self, outputs: list[dict]) -> pd.DataFrame:
        return pd.DataFrame({n: [out.get(n) for out in outputs] for n in self.names}, dtype=object)

    def close(self) -> None:
        pass


def keyed_steps_stream(spark: SparkSession, stream: DataFrame, keys: str | list[str], order: list[str], step: Callable,
                       schema: str, folder: str) -> DataFrame:
    """Drain ``stream`` through ``step(row, state) -> (outputs, state)`` per key; return all outputs so far.

    A key has no state (None) at first; after that, the last one returned, which must
    be JSON-serialisable.  Rows of a later micro-batch follow all rows of earlier ones.  One task handles a
    key's rows of one micro-batch; if they are many, they are sorted in temporary files.
    """
    ensure_python_package(spark)
    names = [f.strip().split()[0] for f in schema.split(",")]
    # Spark also loads the processor in a process beside the driver, which has no copy of this package.
    cloudpickle.register_pickle_by_value(tributary)
    try:
        stepped = stream.groupBy(*([keys] if isinstance(keys, str) else keys)).transformWithStateInPandas(
            KeyedSteps(step, order, names), outputStructType=schema, outputMode="Append", timeMode="None")
    finally:
        cloudpickle.unregister_pickle_by_value(tributary)
    # Only this store offers the state that the processor declares; the session's own choice comes back afterwards.
    store = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, ROCKSDB_STORE)
    try:
        run_until_drained(stepped, folder)
    finally:
        spark.conf.set(STORE_SETTING, store)
    return spark.read.schema(schema).parquet(f"{folder}/data")
