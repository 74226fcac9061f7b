"""Two-input operators: interval equi-joins and a temporal gate.

**Interval join.** Rows pair when keys are equal and times differ by at most
``tolerance``. Joining on the key alone would compare every pair of a hot
key; instead both sides also carry a time bucket of width ``tolerance``: the
left row its own bucket, the right row the three buckets around it. Two
times at most one bucket width apart have bucket numbers that differ by at
most one, so every qualifying pair meets in exactly one bucket and the
equi-join key ``(key, bucket)`` bounds each join group by time density
instead of key popularity.

**Gate.** A switch ``(key, ts, duration)`` holds its key open over
``[ts, ts + duration)``; a reading passes iff some switch of its key is open
at its time. That is a running maximum of "open until" over switches and
readings of a key in time order (switch first at equal times). It is computed
per (key, time bucket); what earlier buckets leave open is carried in from a
small per-bucket table, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us


def _bucket(us_col, width_us: int):
    return F.floor(us_col / F.lit(width_us)).cast("long")


def interval_pairs(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                   tolerance, how: str = "inner") -> DataFrame:
    """Join ``left`` and ``right`` on equal ``key`` and ``|right_ts - left_ts| <=
    tolerance``. ``how`` is ``inner``, ``left_anti`` or ``left_semi``.

    Column names of the two sides must not collide except for ``key``.
    """
    tol = duration_us(tolerance)
    width = max(tol, 1)
    lt, rt = F.unix_micros(F.col(left_ts)), F.unix_micros(F.col(right_ts))
    l_side = left.withColumn("_lb", _bucket(lt, width))
    r_side = (right.withColumn("_rt_us", rt)
              .withColumn("_rb", F.explode(F.array(*[_bucket(rt, width) + F.lit(d)
                                                     for d in (-1, 0, 1)])))
              .withColumnRenamed(key, "_rkey"))
    cond = ((F.col(key) == F.col("_rkey")) & (F.col("_lb") == F.col("_rb"))
            & (F.abs(F.col("_rt_us") - F.unix_micros(F.col(left_ts))) <= F.lit(tol)))
    joined = l_side.join(r_side, cond, how)
    drop = ["_lb"] if how in ("left_anti", "left_semi") else ["_lb", "_rb", "_rkey", "_rt_us"]
    return joined.drop(*drop)


def gate_open(readings: DataFrame, switches: DataFrame, key: str = "sensor_id",
              ts: str = "ts", switch_ts: str = "ts", duration_ms: str = "duration_ms",
              bucket="10 minutes") -> DataFrame:
    """Readings that fall inside an opening of a switch of the same key.

    Switches with a null, zero or negative duration open nothing; overlapping
    switches extend, never shorten, an opening. Returns the reading columns.
    """
    width = duration_us(bucket)
    cols = readings.columns
    sw = (switches.where(F.col(duration_ms) > 0)
          .select(F.col(key).alias("_k"), F.unix_micros(F.col(switch_ts)).alias("_pos"),
                  (F.unix_micros(F.col(switch_ts)) + F.col(duration_ms) * 1000).alias("_until")))
    sw = sw.withColumn("_b", _bucket(F.col("_pos"), width))
    rd = (readings.withColumn("_k", F.col(key))
          .withColumn("_pos", F.unix_micros(F.col(ts)))
          .withColumn("_b", _bucket(F.col("_pos"), width)))
    # What each bucket inherits: the latest "open until" of switches in
    # earlier buckets of the same key. One row per (key, bucket) in use.
    per_bucket = (sw.groupBy("_k", "_b").agg(F.max("_until").alias("_bmax"))
                  .unionByName(rd.select("_k", "_b").distinct()
                               .withColumn("_bmax", F.lit(None).cast("long")))
                  .groupBy("_k", "_b").agg(F.max("_bmax").alias("_bmax")))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_k", "_b", F.max("_bmax").over(earlier).alias("_carry"))
    tagged = (sw.withColumn("_switch", F.lit(0))
              .unionByName(rd.withColumn("_switch", F.lit(1))
                             .withColumn("_until", F.lit(None).cast("long")),
                           allowMissingColumns=True))
    with_carry = tagged.join(carried, ["_k", "_b"], "left")
    run = (Window.partitionBy("_k", "_b").orderBy("_pos", "_switch")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opened = with_carry.withColumn(
        "_open", F.greatest(F.col("_carry"), F.max("_until").over(run)))
    return (opened.where((F.col("_switch") == 1) & (F.col("_open") > F.col("_pos")))
                  .select(*cols))
