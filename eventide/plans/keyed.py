"""Jobs over ``key epoch_seconds`` socket lines (``keyed_time_lines``):
parsing, the last arrived time per key and window with and without a
bounded watermark, a punctuated watermark audit, and window firings with
allowed lateness. Arrival order is ``(arrival, line_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import allowed_lateness_firings as firings
from eventide.operators.watermarks import (
    counts_in_window, late_flag, watermark_ascending, watermark_bounded, watermark_punctuated,
)
from eventide.operators.windows import with_tumbling_window
from eventide.plans.inputs import KEYED_ROWS_SQL, keyed_time_rows, window_start_sql
from eventide.sources.tables import read_table

ARRIVAL = ["arrival", "line_id"]
MARKER_KEY = "sensor_1"


def _bounds(spark, folder):
    return read_table(spark, folder, "keyed_time_lines")


def ingest_keyed_times(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_time_rows(spark, folder)


def _last_arrived(rows: DataFrame) -> DataFrame:
    last = F.max_by("ts", F.struct(*ARRIVAL))
    return rows.groupBy("key", "window_end").agg(last.alias("last_ts"))


def window_last_arrived(spark: SparkSession, folder: str, size="10 seconds") -> DataFrame:
    """Event time of the last arrived line per key and window, nothing dropped."""
    return _last_arrived(with_tumbling_window(keyed_time_rows(spark, folder), "ts", size))


def window_last_value_drop_late(spark: SparkSession, folder: str, size="10 seconds",
                                delay="5 seconds") -> DataFrame:
    """The live keyed-window job: lines that reach a closed window are dropped."""
    marked = watermark_bounded(keyed_time_rows(spark, folder), "ts", ARRIVAL, delay,
                               unique_order=True, bounds_from=_bounds(spark, folder))
    windowed = with_tumbling_window(marked, "ts", size)
    return _last_arrived(windowed.where(counts_in_window(F.col("window_end"))))


def punctuated_watermark_audit(spark: SparkSession, folder: str, delay="60 seconds") -> DataFrame:
    marked = watermark_punctuated(keyed_time_rows(spark, folder), "ts", ARRIVAL,
                                  F.col("key") == MARKER_KEY, delay, unique_order=True,
                                  bounds_from=_bounds(spark, folder))
    return marked.select("line_id", "key", "ts", "watermark", late_flag().alias("late"))


def allowed_lateness_firings(spark: SparkSession, folder: str, size="10 seconds",
                             lateness="5 seconds") -> DataFrame:
    marked = watermark_ascending(keyed_time_rows(spark, folder), "ts", ARRIVAL,
                                 unique_order=True, bounds_from=_bounds(spark, folder))
    windowed = with_tumbling_window(marked, "ts", size)
    return firings(windowed, ["key"], ARRIVAL, lateness)


INGEST_KEYED_TIMES_SQL = f"SELECT * FROM ({KEYED_ROWS_SQL})"

_WIN10 = window_start_sql("epoch_us(ts)", 10_000_000)

WINDOW_LAST_ARRIVED_SQL = f"""
SELECT key, make_timestamp({_WIN10} + 10000000) AS window_end,
       arg_max(ts, (arrival, line_id)) AS last_ts
FROM ({KEYED_ROWS_SQL}) GROUP BY key, window_end
"""

_PRIOR_SQL = f"""
SELECT *, max(epoch_us(ts)) OVER (ORDER BY arrival, line_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
       max(CASE WHEN key = 'sensor_1' THEN epoch_us(ts) END) OVER (ORDER BY arrival, line_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS marker_prior
FROM ({KEYED_ROWS_SQL})
"""

WINDOW_LAST_VALUE_DROP_LATE_SQL = f"""
SELECT key, make_timestamp(ws + 10000000) AS window_end, arg_max(ts, (arrival, line_id)) AS last_ts
FROM (SELECT *, {_WIN10} AS ws FROM ({_PRIOR_SQL}))
WHERE prior IS NULL OR prior - 5000000 < ws + 10000000 - 1000
GROUP BY key, ws
"""

PUNCTUATED_WATERMARK_AUDIT_SQL = f"""
SELECT line_id, key, ts, make_timestamp(marker_prior - 60000000) AS watermark,
       coalesce(epoch_us(ts) < marker_prior - 60000000, false) AS late
FROM ({_PRIOR_SQL})
"""

ALLOWED_LATENESS_FIRINGS_SQL = f"""
WITH c AS (
  SELECT key, arrival, line_id, ws,
         CASE WHEN prior IS NULL OR prior - 1000 < ws + 10000000 - 1000 THEN 'on'
              WHEN prior - 1000 < ws + 10000000 - 1000 + 5000000 THEN 'tol' ELSE 'drop' END AS cls
  FROM (SELECT *, {_WIN10} AS ws FROM ({_PRIOR_SQL}))),
n AS (SELECT key, ws, count(*) FILTER (WHERE cls = 'on') AS n_on FROM c GROUP BY key, ws),
f AS (
  SELECT key, ws, 1 AS firing, n_on AS row_count FROM n WHERE n_on > 0
  UNION ALL
  SELECT c.key, c.ws,
         row_number() OVER (PARTITION BY c.key, c.ws ORDER BY arrival, line_id)
           + CASE WHEN n.n_on > 0 THEN 1 ELSE 0 END,
         n.n_on + row_number() OVER (PARTITION BY c.key, c.ws ORDER BY arrival, line_id)
  FROM c JOIN n USING (key, ws) WHERE cls = 'tol')
SELECT key, make_timestamp(ws + 10000000) AS window_end, firing,
       CASE WHEN firing = 1 THEN 'first' ELSE 'second' END AS label, row_count
FROM f
"""
