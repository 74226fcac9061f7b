"""Extension points for a caller's own logic, at the places where the event
jobs have theirs: row maps and filters, flat maps with side outputs,
mergeable window aggregates, whole-window functions, and keyed (or two-input)
process functions with state and timers.

All of them run in Python workers over Arrow batches (``mapInPandas`` /
``applyInPandas``); Spark still partitions and shuffles the work.

* ``window_aggregate`` folds rows into one accumulator per (key, window) in
  every task and only ships accumulators. A task holds a bounded number of them
  and merging one group holds two.
* ``keyed_process`` sorts each partition by (key, time) and streams through
  it, keeping only the current key's state and timers in memory; a key's
  history is never collected into one group.
* ``window_apply`` hands the caller every row of one (key, window), as the
  buffered window functions it stands for do; prefer ``window_aggregate``
  when the function can be expressed incrementally.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.windows import with_tumbling_window
from eventide.session import ship_package


def _schema(schema) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame.from_records(rows, columns=names) if rows else pd.DataFrame(
        {n: pd.Series(dtype="object") for n in names})


def _starts(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    """Where a new group of equal ``cols`` begins in sorted rows."""
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for c in cols:
        cur, prev = pdf[c], pdf[c].shift()
        change |= ~((cur == prev) | (cur.isna() & prev.isna())).to_numpy(dtype=bool)
    return np.flatnonzero(change)


def _sorted_groups(batches, cols: list[str]):
    """Yield consecutive groups of equal ``cols`` from batches already sorted
    by ``cols``. The parts of a group that spans batches are joined once."""

    def key(pdf, at):
        return [None if pd.isna(pdf[c].iat[at]) else pdf[c].iat[at] for c in cols]

    parts: list = []
    for pdf in batches:
        if pdf.empty:
            continue
        if parts and key(parts[-1], -1) != key(pdf, 0):
            yield pd.concat(parts, ignore_index=True)
            parts = []
        starts = _starts(pdf, cols)
        for a, b in zip(starts[:-1], starts[1:]):
            yield pd.concat([*parts, pdf.iloc[a:b]], ignore_index=True) if parts else pdf.iloc[a:b]
            parts = []
        parts.append(pdf.iloc[starts[-1]:])
    if parts:
        yield pd.concat(parts, ignore_index=True)


def map_rows(df: DataFrame, fn: Callable, schema, setup: Callable | None = None,
             teardown: Callable | None = None) -> DataFrame:
    """Apply ``fn(batch: pandas.DataFrame, resource) -> pandas.DataFrame`` to
    every Arrow batch; returning fewer rows filters. ``setup()`` runs once per
    task before the first batch and its result is passed as ``resource``;
    ``teardown(resource)`` runs when the task's input is exhausted."""
    out = _schema(schema)
    ship_package(df.sparkSession)

    def run(batches):
        resource = setup() if setup else None
        try:
            for pdf in batches:
                res = fn(pdf, resource)
                if res is not None and len(res):
                    yield res[out.names]
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, out)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], Iterable[pd.DataFrame]], schema) -> DataFrame:
    """Zero or more output rows per input row: ``fn(batch)`` gets an Arrow batch as a
    pandas DataFrame and gives any number of DataFrames.

    Side outputs are rows carrying a tag column declared in ``schema``; the
    branches are then selected with ``where(tag == ...)``.
    """
    out = _schema(schema)
    ship_package(df.sparkSession)

    def run(batches):
        for pdf in batches:
            for rows in fn(pdf):
                if len(rows):
                    yield rows[out.names]

    return df.mapInPandas(run, out)


# Accumulators that a task holds before it passes them on.
HELD_GROUPS = 20_000


def window_aggregate(df: DataFrame, keys: list[str], ts: str, size,
                     create: Callable, add: Callable, merge: Callable, result: Callable,
                     schema, finisher: Callable | None = None) -> DataFrame:
    """A mergeable aggregate per key and tumbling window.

    ``create() -> acc``, ``add(acc, rows) -> acc``, ``merge(a, b) -> acc`` and
    ``result(acc) -> value``. ``rows`` holds the rows of one window in a batch, as an
    array for each column. The output row is
    ``finisher(key: dict, window_start, window_end, value) -> dict``, or by
    default the keys, the window bounds and ``value``.
    """
    out = _schema(schema)
    ship_package(df.sparkSession)
    windowed = with_tumbling_window(df, ts, size)
    key_fields = [windowed.schema[k] for k in keys]
    partial_schema = StructType([*key_fields, windowed.schema["window_start"],
                                 windowed.schema["window_end"]]).add("_acc", "binary")
    group_cols = [*keys, "window_start", "window_end"]

    def partials(batches):
        accs: dict = {}

        def passed_on():
            return _frame([dict(zip(group_cols, g), _acc=pickle.dumps(a)) for g, a in accs.items()], partial_schema.names)

        for pdf in batches:
            if pdf.empty:
                continue
            number = pdf.groupby(group_cols, dropna=False, sort=False).ngroup().to_numpy()
            order = np.argsort(number, kind="stable")
            starts = np.flatnonzero(np.diff(number[order], prepend=-1))
            arrays = {c: pdf[c].to_numpy()[order] for c in pdf.columns}
            groups = zip(*(pdf[c].iloc[order[starts]].tolist() for c in group_cols))
            for g, a, b in zip(groups, starts, [*starts[1:], len(pdf)]):
                g = tuple(None if pd.isna(v) else v for v in g)
                accs[g] = add(accs[g] if g in accs else create(), {c: v[a:b] for c, v in arrays.items()})
            if len(accs) >= HELD_GROUPS:
                yield passed_on()
                accs.clear()
        if accs:
            yield passed_on()

    def finals(batches):
        rows, group, merged = [], None, None

        def close():
            value = result(merged)
            key = dict(zip(keys, group[:len(keys)]))
            start, end = group[len(keys)], group[len(keys) + 1]
            if finisher is not None:
                rows.append(finisher(key, start, end, value))
            else:
                rows.append({**key, "window_start": start, "window_end": end, "value": value})

        for pdf in batches:
            cols = [[None if pd.isna(v) else v for v in pdf[c].tolist()] for c in group_cols]
            for i, acc in enumerate(pdf["_acc"].tolist()):
                g = tuple(c[i] for c in cols)
                if g != group:
                    if group is not None:
                        close()
                    group, merged = g, pickle.loads(acc)
                else:
                    merged = merge(merged, pickle.loads(acc))
                if len(rows) >= 10_000:
                    yield _frame(rows, out.names)
                    rows.clear()
        if group is not None:
            close()
        if rows:
            yield _frame(rows, out.names)

    shipped = (windowed.mapInPandas(partials, partial_schema)
               .repartition(*group_cols).sortWithinPartitions(*group_cols))
    return shipped.mapInPandas(finals, out)


def window_apply(df: DataFrame, keys: list[str], ts: str, size, fn: Callable, schema) -> DataFrame:
    """``fn(rows: pandas.DataFrame)`` over all rows of each (key, tumbling
    window), or of each window when ``keys`` is empty. It returns a pandas
    DataFrame, one row as a dict, or a list of dicts."""
    out = _schema(schema)
    ship_package(df.sparkSession)
    windowed = with_tumbling_window(df, ts, size)
    group_cols = [*keys, "window_start", "window_end"]

    def run(batches):
        rows: list[dict] = []
        for pdf in _sorted_groups(batches, group_cols):
            res = fn(pdf)
            if isinstance(res, pd.DataFrame):
                if len(res):
                    yield res[out.names]
            elif isinstance(res, dict):
                rows.append(res)
            elif res is not None:
                rows.extend(res)
            if len(rows) >= 10_000:
                yield _frame(rows, out.names)
                rows = []
        if rows:
            yield _frame(rows, out.names)

    ordered = windowed.repartition(*group_cols).sortWithinPartitions(*group_cols)
    return ordered.mapInPandas(run, out)


class KeyContext:
    """What a process function sees for the current key: ``key``, ``now``
    (the current row's time), a mutable ``state`` dict, ``timer(t)`` to
    register a deadline and ``emit(row)`` to produce output."""

    def __init__(self, key):
        self.key = key
        self.now = None
        self.state: dict = {}
        self._timers: list = []
        self._seq = 0
        self.out: list[dict] = []

    def timer(self, when) -> None:
        self._seq += 1
        heapq.heappush(self._timers, (when, self._seq))

    def cancel_timers(self) -> None:
        self._timers.clear()

    def emit(self, row: dict) -> None:
        self.out.append(row)

    def _due(self, until):
        while self._timers and (until is None or self._timers[0][0] <= until):
            yield heapq.heappop(self._timers)[0]


class ProcessFunction:
    """A caller's ``process`` and ``on_timer`` over the rows of one key in time order."""

    def __init__(self, ts: str, process: Callable, on_timer: Callable | None):
        self.ts, self.process, self.on_timer = ts, process, on_timer

    def fire(self, ctx: KeyContext, until) -> None:
        """Fire timers due at or before ``until``, or all of them if it is None."""
        for t in ctx._due(until):
            ctx.now = t
            if self.on_timer is not None:
                self.on_timer(ctx, t)

    def row(self, ctx: KeyContext, row: dict) -> None:
        self.fire(ctx, row[self.ts])
        ctx.now = row[self.ts]
        self.process(ctx, row)


def keyed_process(df: DataFrame, key: str, order_cols: list[str], ts: str,
                  process: Callable[[KeyContext, dict], None], schema,
                  on_timer: Callable[[KeyContext, object], None] | None = None,
                  delay: str = "10 seconds") -> DataFrame:
    """Run ``process(ctx, row)`` over each key's rows in ``order_cols`` order.

    Before a row is handled, timers due at or before its ``ts`` fire
    ``on_timer(ctx, t)`` in time order; when a key's rows are exhausted its
    remaining timers fire, as at the end of a bounded input.

    On a stream the same functions run on Spark's keyed state: a row waits until no
    earlier one can come, which is when the latest ``ts`` is ``delay`` past it. Rows that
    come later than that are dropped, and ``ctx.state`` has to be picklable.
    """
    out = _schema(schema)
    ship_package(df.sparkSession)
    function = ProcessFunction(ts, process, on_timer)
    if df.isStreaming:
        from eventide.streaming.process import process_stream
        return process_stream(df, key, order_cols, function, out, delay)
    ordered = df.repartition(key).sortWithinPartitions(key, *order_cols)

    def run(batches):
        ctx = None
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = row[key]
                if ctx is None or not (k == ctx.key or (pd.isna(k) and pd.isna(ctx.key))):
                    if ctx is not None:
                        function.fire(ctx, None)
                        if ctx.out:
                            yield _frame(ctx.out, out.names)
                    ctx = KeyContext(k)
                function.row(ctx, row)
            if ctx is not None and ctx.out:
                yield _frame(ctx.out, out.names)
                ctx.out = []
        if ctx is not None:
            function.fire(ctx, None)
            if ctx.out:
                yield _frame(ctx.out, out.names)

    return ordered.mapInPandas(run, out)


def co_process(left: DataFrame, right: DataFrame, key: str, ts: str,
               process: Callable[[KeyContext, dict], None], schema,
               on_timer: Callable | None = None, right_first: bool = False,
               delay: str = "10 seconds") -> DataFrame:
    """``keyed_process`` over two tables or two streams sharing state: rows of both are
    merged by ``(ts, input)`` and carry ``_input`` = 0 (left) or 1 (right);
    at equal times the left input goes first unless ``right_first``. Two streams advance
    with the slower one."""
    if left.isStreaming:
        left, right = left.withWatermark(ts, delay), right.withWatermark(ts, delay)
    first, second = (1, 0) if right_first else (0, 1)
    tagged = (left.withColumn("_input", F.lit(0)).withColumn("_rank", F.lit(first))
              .unionByName(right.withColumn("_input", F.lit(1)).withColumn("_rank", F.lit(second)),
                           allowMissingColumns=True))
    return keyed_process(tagged, key, [ts, "_rank"], ts, process, schema, on_timer, None if left.isStreaming else delay)
