"""Process functions on streams, with Spark's keyed state and timers.

The caller's functions are those of ``operators.user_functions``. A key's rows wait in a
list until the watermark has passed them, and then go to the function in order. What the
function keeps for the key, its state and its timers, is one more value. Both are part of
the query's checkpoint, so a restart goes on where the last batch ended.
"""

from __future__ import annotations

import pickle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from eventide.session import carry_code

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_state(spark: SparkSession, *classes: type) -> None:
    """Make ready for operators built of ``classes`` on Spark's typed keyed state.

    They need the state store that can hold lists, maps and timers; a query that was started
    with another one keeps it, as its checkpoint names it."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    carry_code(*classes)


class KeyedProcess(StatefulProcessor):
    def __init__(self, function, order_cols: list[str], columns: list[str], names: list[str]):
        self.function, self.order_cols, self.columns, self.names = function, order_cols, columns, names

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "at long, row binary")
        self.kept = handle.getValueState("kept", "wake long, context binary")

    def wake_at(self, old: int | None, at: int | None) -> None:
        """Have one timer for the key, in epoch milliseconds."""
        if old != at:
            if old is not None:
                self.handle.deleteTimer(old)
            if at is not None:
                self.handle.registerTimer(at)

    def handleInputRows(self, key, rows, timerValues):
        first = None
        for pdf in rows:
            pdf.columns = self.columns  # constants of a union arrive without their names
            times = pdf[self.function.ts].astype("datetime64[us]").astype("int64").tolist()
            self.waiting.appendList([(t, pickle.dumps(r)) for t, r in zip(times, pdf.to_dict("records"))])
            first = min([*times, *([] if first is None else [first])])
        wake, context = self.kept.get() if self.kept.exists() else (None, b"")
        soonest = first // 1000 if wake is None else min(wake, first // 1000)
        self.wake_at(wake, soonest)
        self.kept.update((soonest, context))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        from eventide.operators.user_functions import KeyContext, _frame

        now = timerValues.getCurrentWatermarkInMs()
        _, saved = self.kept.get()
        ctx = KeyContext(key[0])
        if saved:
            ctx.state, ctx._timers, ctx._seq = pickle.loads(saved)
        rows = list(self.waiting.get())
        due = [pickle.loads(row) for at, row in rows if at <= now * 1000]
        later = [(at, row) for at, row in rows if at > now * 1000]
        due.sort(key=lambda row: [(not pd.isna(row[c]), None if pd.isna(row[c]) else row[c]) for c in self.order_cols])
        for row in due:
            self.function.row(ctx, row)
        self.function.fire(ctx, pd.Timestamp(now, unit="ms"))
        if due:
            self.waiting.put(later) if later else self.waiting.clear()
        # Rounded up, so that a time within a millisecond has passed when the key wakes.
        soon = [at // 1000 + 1 for at, _ in later] + [-(-t.value // 1_000_000) for t, _ in ctx._timers]
        soonest = max(min(soon), now + 1) if soon else None
        self.wake_at(None, soonest)  # Spark removes the timer that has just fired
        self.kept.update((soonest, pickle.dumps((ctx.state, ctx._timers, ctx._seq))))
        if ctx.out:
            yield _frame(ctx.out, self.names)

    def close(self) -> None:
        pass


def process_stream(df: DataFrame, key: str, order_cols: list[str], function, schema: StructType,
                   delay: str | None) -> DataFrame:
    """The stream form of ``keyed_process``. Without ``delay``, ``df`` has its watermark."""
    prepare_state(df.sparkSession, KeyedProcess, type(function))
    timed = df.withWatermark(function.ts, delay) if delay else df
    return timed.groupBy(key).transformWithStateInPandas(
        KeyedProcess(function, order_cols, df.columns, schema.names), schema, "append", "EventTime")
