"""Watermarks over an arrival order, computed in parallel.

A row's watermark is the largest event time among rows strictly earlier in
arrival order, minus a delay. Taken literally that is a running maximum over
the whole table, and an unpartitioned ``Window.orderBy`` would move every
row into one task. Instead the order is cut into contiguous buckets:

1. bucket bounds are approximate quantiles of the leading order column
   (``percentile_approx``, a bounded list: one value per bucket), and
   ``Bucketizer`` assigns each row its bucket by binary search;
2. each bucket's maximum is aggregated (one row per bucket) and an exclusive
   running maximum over that small table gives what precedes each bucket;
   it is broadcast back, its size bounded by the bucket count;
3. inside each bucket a running frame gives the maximum of the earlier rows
   of the same bucket; rows that tie on the whole order key see only rows
   before the tie.

Every bucket is one task of roughly equal size, whatever the table size.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.timecols import duration_us
from eventide.session import default_buckets

_INF = float("inf")


def _sort_key(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        c = F.unix_micros(c.cast("timestamp"))
    return c.cast("double")


def order_buckets(df: DataFrame, order_col: str, buckets: int | None = None,
                  bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``_bucket``: contiguous, roughly equal ranges of ``order_col``."""
    n = buckets or default_buckets(df.sparkSession)
    keyed = df.withColumn("_okey", _sort_key(df, order_col))
    if n <= 1:
        return keyed.withColumn("_bucket", F.lit(0)).drop("_okey")
    source = bounds_from if bounds_from is not None else df
    probs = [i / n for i in range(1, n)]
    bounds = source.agg(F.percentile_approx(_sort_key(source, order_col), probs,
                                            max(1_000, 16 * n)).alias("b")).first()["b"] or []
    splits = [-_INF] + sorted(set(b for b in bounds if b is not None and b == b)) + [_INF]
    if len(splits) < 3:
        return keyed.withColumn("_bucket", F.lit(0)).drop("_okey")
    bucketizer = Bucketizer(splits=splits, inputCol="_okey", outputCol="_bucketd",
                            handleInvalid="keep")
    return (bucketizer.transform(keyed)
            .withColumn("_bucket", F.col("_bucketd").cast("int"))
            .drop("_okey", "_bucketd"))


def max_before(df: DataFrame, value: Column | str, order_cols: list[str],
               out_col: str = "prior_max", unique_order: bool = False,
               buckets: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over rows strictly earlier in
    ``order_cols`` order (null for the first row; nulls in ``value`` ignored).

    Set ``unique_order`` when ``order_cols`` has no ties to skip the tie step.
    """
    v = F.col(value) if isinstance(value, str) else value
    bucketed = order_buckets(df, order_cols[0], buckets, bounds_from).withColumn("_v", v)
    per_bucket = bucketed.groupBy("_bucket").agg(F.max("_v").alias("_bmax"))
    ahead = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select("_bucket", F.max("_bmax").over(ahead).alias("_before"))
    joined = bucketed.join(F.broadcast(prior), "_bucket", "left")
    running = (Window.partitionBy("_bucket").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = joined.withColumn("_local", F.max("_v").over(running))
    if not unique_order:
        # Every row of a tie group takes the value of the group's first row;
        # a null there (nothing earlier in the bucket) must win the minimum.
        tie = Window.partitionBy("_bucket", *order_cols)
        first = F.struct(F.col("_local").isNotNull().alias("k"), F.col("_local").alias("v"))
        local = local.withColumn("_local", F.min(first).over(tie)["v"])
    return (local.withColumn(out_col, F.greatest(F.col("_before"), F.col("_local")))
                 .drop("_bucket", "_v", "_before", "_local"))


def with_watermark_column(df: DataFrame, ts: str, order_cols: list[str], delay,
                          marker: Column | None = None, out_col: str = "watermark",
                          unique_order: bool = False, buckets: int | None = None,
                          bounds_from: DataFrame | None = None) -> DataFrame:
    """Add the watermark each row sees: the largest ``ts`` of earlier rows
    (earlier marker rows only, if ``marker`` is given) minus ``delay``."""
    delay_us = duration_us(delay)
    value = F.unix_micros(F.col(ts))
    if marker is not None:
        value = F.when(marker, value)
    out = max_before(df, value, order_cols, "_prior", unique_order, buckets, bounds_from)
    return (out.withColumn(out_col, F.timestamp_micros(F.col("_prior") - F.lit(delay_us)))
               .drop("_prior"))


def watermark_ascending(df: DataFrame, ts: str, order_cols: list[str], **kw) -> DataFrame:
    """Ascending-timestamp watermark: highest time so far minus 1 ms."""
    return with_watermark_column(df, ts, order_cols, "1 millisecond", **kw)


def watermark_bounded(df: DataFrame, ts: str, order_cols: list[str], delay="5 seconds",
                      **kw) -> DataFrame:
    """Bounded-delay watermark: highest time so far minus ``delay``."""
    return with_watermark_column(df, ts, order_cols, delay, **kw)


def watermark_punctuated(df: DataFrame, ts: str, order_cols: list[str], marker: Column,
                         delay="60 seconds", **kw) -> DataFrame:
    """Punctuated watermark: only ``marker`` rows advance it."""
    return with_watermark_column(df, ts, order_cols, delay, marker=marker, **kw)


def late_flag(ts: str = "ts", watermark: str = "watermark") -> Column:
    """True when the row's time is behind its watermark."""
    return F.coalesce(F.col(ts) < F.col(watermark), F.lit(False))


def counts_in_window(window_end: Column, watermark: str = "watermark") -> Column:
    """A row still counts in a window when the watermark has not reached the
    window's last instant (end minus 1 ms)."""
    last = F.timestamp_micros(F.unix_micros(window_end) - F.lit(1000))
    return F.col(watermark).isNull() | (F.col(watermark) < last)


def keyed_running_before(df: DataFrame, key: str, ts: str, order_cols: list[str],
                         maxima: dict | None = None, minima: dict | None = None,
                         sums: dict | None = None, bucket="1 minute",
                         descending: bool = False) -> DataFrame:
    """Per key, running maxima, minima and sums over the key's rows strictly
    before each row in ``order_cols`` order (reversed when ``descending``, to
    look at later rows). ``order_cols[0]`` must be the timestamp ``ts``.

    Each dict maps output names to column expressions (nulls ignored; use a
    struct to fetch the nearest row). Rows are partitioned by
    ``(key, time bucket)``, so one hot key is spread over as many tasks as it
    has buckets; what other buckets contribute comes from a per-bucket table
    (one row per key and bucket in use) prefixed per key.
    """
    width = duration_us(bucket)
    specs = ([(n, e, "max") for n, e in (maxima or {}).items()]
             + [(n, e, "min") for n, e in (minima or {}).items()]
             + [(n, e, "sum") for n, e in (sums or {}).items()])
    agg = {"max": F.max, "min": F.min, "sum": F.sum}
    b = df.withColumn("_kb", F.floor(F.unix_micros(F.col(ts)) / F.lit(width)).cast("long"))
    for n, e, _ in specs:
        b = b.withColumn(f"_v_{n}", e)
    per_bucket = b.groupBy(key, "_kb").agg(*[agg[k](f"_v_{n}").alias(f"_m_{n}")
                                            for n, _, k in specs])
    kb = F.desc("_kb") if descending else F.asc("_kb")
    earlier = Window.partitionBy(key).orderBy(kb).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, "_kb", *[agg[k](f"_m_{n}").over(earlier).alias(f"_c_{n}")
                                              for n, _, k in specs])
    joined = b.join(carried, [key, "_kb"], "left")
    order = [F.desc(c) if descending else F.asc(c) for c in order_cols]
    running = (Window.partitionBy(key, "_kb").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    for n, _, k in specs:
        local = agg[k](f"_v_{n}").over(running)
        carry = F.col(f"_c_{n}")
        if k == "max":
            joined = joined.withColumn(n, F.greatest(carry, local))
        elif k == "min":
            joined = joined.withColumn(n, F.least(carry, local))
        else:
            joined = joined.withColumn(n, F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
    drop = ["_kb"] + [f"_v_{n}" for n, _, _ in specs] + [f"_c_{n}" for n, _, _ in specs]
    return joined.drop(*drop)
