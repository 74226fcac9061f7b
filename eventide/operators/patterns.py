"""Sequence patterns over each key's events: strictly adjacent events that
match a list of conditions in order, spanning less than ``within``, and running lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us


def consecutive_pattern(df: DataFrame, key: str, order_cols: list[str], stages: list[Column], within,
                        ts: str = "ts", carry: list[str] | None = None, bucket="1 minute") -> DataFrame:
    """Rows that complete a match: adjacent events of a key of which the first meets the
    first of ``stages``, the next the second and so on, with ``last.ts - first.ts < within``.

    For every earlier stage ``i`` (1-based) and column ``c`` in ``carry`` the result has
    ``stage{i}_{c}``. Matches may overlap. ``order_cols[0]`` must be ``ts``. Every event is
    tested once, and its answers travel as one number. Events are sorted once, by key and
    stretch of time, so a busy key is spread over many tasks; a stretch also gets the events
    shortly before it that its own can follow.
    """
    within_us, last = duration_us(within), len(stages) - 1
    width = max(within_us, duration_us(bucket))
    met = reduce(lambda a, b: a.bitwiseOR(b), [
        F.when(stage, F.lit(1 << i)).otherwise(F.lit(0)) for i, stage in enumerate(stages)])
    time = F.unix_micros(F.col(ts))
    home = F.floor(time / width)
    # A row is also seen from the next stretch if an event there can follow it in time.
    reach = F.floor((time + within_us - 1) / width)
    rows = df.withColumn("_met", met).withColumn("_t", time).withColumn("_home", home).withColumn(
        "_stretch", F.explode(F.array_distinct(F.array(home, reach))))
    before = Window.partitionBy(key, "_stretch").orderBy(*order_cols)
    seen = F.struct("_met", "_t", *(carry or []))
    for back in range(1, last + 1):
        rows = rows.withColumn(f"_back{back}", F.lag(seen, back).over(before))
    matched = (F.col("_met").bitwiseAND(1 << last) != 0) & (F.col("_home") == F.col("_stretch"))
    for back in range(1, last + 1):
        matched &= F.coalesce(F.col(f"_back{back}._met").bitwiseAND(1 << (last - back)) != 0, F.lit(False))
    if last:
        matched &= F.col("_t") - F.col(f"_back{last}._t") < within_us
    earlier = [F.col(f"_back{back}")[c].alias(f"stage{last + 1 - back}_{c}")
               for back in range(1, last + 1) for c in carry or []]
    return rows.where(matched).select(*df.columns, *earlier)


def running_list(df: DataFrame, key: str, order_cols: list[str], col: str,
                 out_col: str) -> DataFrame:
    """Each row with the list of ``col`` over its key's rows so far, in order.

    The output is quadratic in a key's length by definition; the running
    frame is evaluated incrementally, one sorted pass per key.
    """
    w = (Window.partitionBy(key).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # collect_list drops nulls, so wrap each value to keep null elements.
    wrapped = F.collect_list(F.struct(F.col(col).alias("v"))).over(w)
    return df.withColumn(out_col, F.transform(wrapped, lambda s: s["v"]))
