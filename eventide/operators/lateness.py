"""Window results under a watermark: what a live job keeps, drops, and
re-fires with allowed lateness.

Inputs carry a per-row ``watermark`` column (``operators.watermarks``). A
window's last instant is ``window_end - 1 ms``:

* on time: watermark null or below the last instant;
* tolerated: at or past the last instant but below ``last + lateness``;
* dropped: otherwise.

On-time rows of a window are counted in one firing when the watermark
reaches its end; every tolerated row then fires the window again, counting
all rows so far. The watermark never decreases, so all on-time rows of a
window precede its tolerated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us


def _last_instant_us(end_col: str = "window_end"):
    return F.unix_micros(F.col(end_col)) - F.lit(1000)


def classify(df: DataFrame, lateness, end_col: str = "window_end",
             watermark: str = "watermark") -> DataFrame:
    """Add ``lateness_class``: 'on_time', 'tolerated' or 'dropped'."""
    late_us = duration_us(lateness)
    wm = F.unix_micros(F.col(watermark))
    last = _last_instant_us(end_col)
    cls = (F.when(F.col(watermark).isNull() | (wm < last), F.lit("on_time"))
             .when(wm < last + F.lit(late_us), F.lit("tolerated"))
             .otherwise(F.lit("dropped")))
    return df.withColumn("lateness_class", cls)


def allowed_lateness_firings(windowed: DataFrame, keys: list[str], order_cols: list[str],
                             lateness="5 seconds", end_col: str = "window_end") -> DataFrame:
    """One row per firing: keys, window_end, firing (1, 2, ...), label
    ('first' for firing 1, 'second' after) and row_count."""
    c = classify(windowed, lateness, end_col).where(F.col("lateness_class") != "dropped")
    part = [*keys, end_col]
    on = (F.col("lateness_class") == "on_time").cast("long")
    tol = (F.col("lateness_class") == "tolerated").cast("long")
    c = c.withColumn("_n_on", F.sum(on).over(Window.partitionBy(*part)))
    c = c.withColumn("_j", F.sum(tol).over(
        Window.partitionBy(*part).orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    on_time = (c.where(F.col("lateness_class") == "on_time")
                .groupBy(*part).agg(F.count(F.lit(1)).alias("row_count"))
                .withColumn("firing", F.lit(1)))
    late = (c.where(F.col("lateness_class") == "tolerated")
             .select(*part, (F.col("_j") + F.when(F.col("_n_on") > 0, 1).otherwise(0))
                     .cast("int").alias("firing"),
                     (F.col("_n_on") + F.col("_j")).alias("row_count")))
    both = on_time.unionByName(late)
    label = F.when(F.col("firing") == 1, F.lit("first")).otherwise(F.lit("second"))
    return both.select(*part, F.col("firing").cast("int").alias("firing"),
                       label.alias("label"), F.col("row_count").cast("long").alias("row_count"))
