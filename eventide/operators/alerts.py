"""Rising-value alerts with deadlines, as window functions.

Per key, in (ts, tiebreak) order, with at most one pending deadline:

1. a pending deadline at or before a row's time fires first (alert at the
   deadline);
2. the first row, or a fall, clears the deadline;
3. a rise with nothing pending sets a deadline ``ts + duration``;
4. an equal value or a further rise changes nothing;
5. a deadline still pending after the last row fires.

Batch form without a per-key loop: a fall starts a *segment*; only the next
fall can clear a deadline, so a deadline fires iff it is not after the next
fall. Inside a segment, rises at least ``duration`` apart
always start afresh (the previous deadline has fired by then), so rises are
cut into *clusters* at such gaps and only a cluster's sorted rise times are
folded into deadlines: a rise at or after the last deadline sets the next.
A cluster holds only rises less than ``duration`` apart, which keeps the
folded arrays short however long a key's history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us
from eventide.operators.watermarks import keyed_running_before

# Alert text: "sensor <id> has been rising for 1 s".
RISE_MESSAGE_PREFIX = "传感器id为:"
RISE_MESSAGE_SUFFIX = "的传感器温度值已经连续1s上升了。"


def rising_alerts(df: DataFrame, key: str, value: str, ts: str = "ts",
                  tiebreak: str | None = None, duration="1 second",
                  bucket="1 minute") -> DataFrame:
    """``(key, alert_ts)`` for every deadline that fires.

    Every step is a running maximum per key over earlier rows: the previous
    value, the last rise and the last fall before each rise, the cluster
    start, and the next fall (a maximum in reverse order). They run per (key,
    time bucket) (``keyed_running_before``), so a busy key is spread over many
    tasks. Rows of equal time are told apart by ``tiebreak``. Only the rise
    times of one cluster are folded together.
    """
    d_us = duration_us(duration)
    tb = tiebreak or "_rowid"
    rows = df.where(F.col(value).isNotNull())
    if tiebreak is None:
        rows = rows.withColumn("_rowid", F.lit(0))
    rows = rows.select(key, ts, tb, value, F.unix_micros(F.col(ts)).alias("_t"))
    order = [ts, tb]

    def before(frame, cols, values, ts_col=ts):
        return keyed_running_before(frame, key, ts_col, cols, maxima=values, bucket=bucket)

    prev = before(rows, order, {"_prev": F.struct(F.col("_t"), F.col(tb), F.col(value))})
    marked = (prev.withColumn("_pv", F.col("_prev")[value]).drop("_prev")
              .withColumn("_fall", F.col("_pv").isNull() | (F.col(value) < F.col("_pv")))
              .withColumn("_rise", F.col(value) > F.col("_pv")))
    # Last rise and last fall before each row, in one pass, as (time, tiebreak).
    place = F.struct(F.col("_t"), F.col(tb))
    around = before(marked, order, {
        "_last_rise": F.when(F.col("_rise"), place),
        "_last_fall": F.when(F.col("_fall"), place)})
    # Next fall after each row: the same maximum over negated times in reverse.
    rev = (around.withColumn("_nt", -F.col("_t")).withColumn("_ntb", -F.col(tb))
           .withColumn("_nts", F.timestamp_micros(-F.col("_t"))))
    ahead = before(rev, ["_nts", "_ntb"], {"_nf": F.when(F.col("_fall"), F.col("_nt"))}, "_nts")
    rises = (ahead.where("_rise")
             .withColumn("_next_fall", -F.col("_nf"))
             .withColumn("_start", F.col("_last_rise").isNull()
                         | (F.col("_last_fall") > F.col("_last_rise"))
                         | (F.col("_t") - F.col("_last_rise._t") >= d_us)))
    # Cluster id: place of the latest cluster-starting rise up to this one.
    starts = before(rises, order, {"_cs": F.when(F.col("_start"), place)})
    starts = starts.withColumn("_cluster", F.when(F.col("_start"), place)
                               .otherwise(F.col("_cs")))
    clusters = starts.groupBy(key, "_cluster").agg(
        F.sort_array(F.collect_list("_t")).alias("_times"),
        F.min("_next_fall").alias("_next_fall"))
    init = F.struct(F.lit(None).cast("long").alias("last"),
                    F.array().cast("array<long>").alias("out"))

    def step(acc, t):
        fresh = acc["last"].isNull() | (t >= acc["last"])
        return F.when(fresh, F.struct((t + F.lit(d_us)).alias("last"),
                                      F.array_append(acc["out"], t + F.lit(d_us)).alias("out"))
                      ).otherwise(acc)

    deadlines = clusters.select(key, "_next_fall",
                                F.explode(F.aggregate("_times", init, step)["out"]).alias("_d"))
    fired = deadlines.where(F.col("_next_fall").isNull() | (F.col("_d") <= F.col("_next_fall")))
    return fired.select(key, F.timestamp_micros("_d").alias("alert_ts"))


def rise_message(key_col: str):
    return F.concat(F.lit(RISE_MESSAGE_PREFIX), F.col(key_col), F.lit(RISE_MESSAGE_SUFFIX))
