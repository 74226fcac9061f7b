"""Sensor monitoring jobs over ``sensor_readings(reading_id, sensor_id, ts,
temperature, arrival)`` and ``switch_events``: filters and routing, window
statistics by event time and by arrival time, freezing and rising-value
alarms, a switch-controlled gate, an hourly health profile, and the split of
late readings.

Floating-point sums are taken through ``decimal(38,18)`` so that results do
not depend on the order in which tasks add values up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us
from eventide.operators.alerts import rise_message, rising_alerts
from eventide.operators.joins import gate_open
from eventide.operators.routing import (
    filter_above, filter_even_ids, freezing_alarms as freezing_side_output, shard_filter,
    split_select,
)
from eventide.operators.watermarks import keyed_running_before, late_flag, watermark_ascending
from eventide.operators.windows import with_tumbling_window
from eventide.plans.inputs import window_start_sql
from eventide.sources.tables import read_table

READING_COLUMNS = ["reading_id", "sensor_id", "ts", "temperature", "arrival"]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings").select(*READING_COLUMNS)


def exact_sum(c: Column) -> Column:
    """Order-independent sum of doubles (exact in decimal, then double)."""
    return F.sum(c.cast("decimal(38,18)")).cast("double")


def exact_avg(c: Column) -> Column:
    return F.avg(c.cast("decimal(38,18)")).cast("double")


def sensor_gap_report(spark: SparkSession, folder: str, longest="3 minutes") -> DataFrame:
    """Silences of a sensor: neighbouring readings more than ``longest`` apart.

    Readings in one slot as wide as that are never too far apart, so the first and last
    of each slot are enough."""
    width = duration_us(longest)
    slots = (readings(spark, folder).groupBy("sensor_id", F.floor(F.unix_micros("ts") / F.lit(width)).alias("slot"))
             .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last")))
    before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("slot"))
    silence = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return slots.withColumn("gap_start", before).where(silence > width).select(
        "sensor_id", "gap_start", "gap_end", F.floor(silence / 1000).alias("gap_ms"))


# -- filters and routing -----------------------------------------------------

def readings_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return filter_above(readings(spark, folder))


def even_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return filter_even_ids(readings(spark, folder))


def shard_readings(spark: SparkSession, folder: str) -> DataFrame:
    routed = shard_filter(readings(spark, folder), "reading_id", 2)
    return routed.select("shard", "reading_id", "sensor_id", "ts", "temperature")


def split_select_readings(spark: SparkSession, folder: str) -> DataFrame:
    return split_select(readings(spark, folder)).select(
        "reading_id", "sensor_id", "ts", "temperature", "labels")


def freezing_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm side output; ``freezing_monitor_job`` also forwards every reading."""
    return freezing_side_output(readings(spark, folder)).select(
        "reading_id", "sensor_id", "ts", "temperature", "message")


def freezing_monitor_job(spark: SparkSession, folder: str, output: str) -> None:
    """Write every reading unchanged to ``output/main`` and alarms to ``output/alarms``."""
    readings(spark, folder).write.mode("overwrite").parquet(f"{output}/main")
    freezing_alarms(spark, folder).write.mode("overwrite").parquet(f"{output}/alarms")


# -- window statistics -------------------------------------------------------

def _windowed(df: DataFrame, ts: str, size) -> DataFrame:
    return with_tumbling_window(df, ts, size)


def sensor_window_min_max(spark: SparkSession, folder: str, size="5 seconds") -> DataFrame:
    rows = _windowed(readings(spark, folder).where(F.col("temperature").isNotNull()), "ts", size)
    return (rows.groupBy("sensor_id", "window_end")
            .agg(F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
            .select("sensor_id", "min_temp", "max_temp", "window_end"))


def sensor_window_avg(spark: SparkSession, folder: str, size="15 seconds") -> DataFrame:
    rows = _windowed(readings(spark, folder).where(F.col("temperature").isNotNull()), "ts", size)
    return rows.groupBy("sensor_id", "window_end").agg(
        F.count(F.lit(1)).alias("reading_count"), exact_avg(F.col("temperature")).alias("avg_temp"))


def sensor_window_min(spark: SparkSession, folder: str, size="15 seconds") -> DataFrame:
    rows = _windowed(readings(spark, folder).where(F.col("temperature").isNotNull()), "ts", size)
    return rows.groupBy("sensor_id", "window_end").agg(F.min("temperature").alias("min_temp"))


def sensor_window_sum_first(spark: SparkSession, folder: str, size="10 seconds") -> DataFrame:
    """Sum per sensor and window; other fields from the first arrived reading."""
    rows = _windowed(readings(spark, folder), "ts", size)
    first = F.min_by(F.struct("reading_id", "ts"), F.struct("arrival", "reading_id"))
    return (rows.groupBy("sensor_id", "window_end")
            .agg(exact_sum(F.col("temperature")).alias("temp_sum"), first.alias("_first"))
            .select("sensor_id", "window_end", "temp_sum",
                    F.col("_first.reading_id").alias("first_reading_id"),
                    F.col("_first.ts").alias("first_ts")))


def arrival_time_window_counts(spark: SparkSession, folder: str, size="15 seconds") -> DataFrame:
    """Mean temperature per sensor in windows of arrival time."""
    rows = _windowed(readings(spark, folder), "arrival", size)
    return rows.groupBy("sensor_id", "window_end").agg(
        F.count(F.lit(1)).alias("reading_count"), exact_avg(F.col("temperature")).alias("avg_temp"))


def arrival_time_min_max(spark: SparkSession, folder: str, size="5 seconds") -> DataFrame:
    rows = _windowed(readings(spark, folder).where(F.col("temperature").isNotNull()),
                     "arrival", size)
    return (rows.groupBy("sensor_id", "window_end")
            .agg(F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
            .select("sensor_id", "min_temp", "max_temp", "window_end"))


def sensor_hourly_profile(spark: SparkSession, folder: str, size="1 hour") -> DataFrame:
    """Readings, missing values, range, mean and freezing readings per sensor
    and hour; redelivered copies (same reading_id) count once."""
    once = readings(spark, folder).select(
        "reading_id", "sensor_id", "ts", "temperature").dropDuplicates()
    rows = _windowed(once, "ts", size)
    t = F.col("temperature")
    return rows.groupBy("sensor_id", "window_start").agg(
        F.countDistinct("reading_id").alias("readings"),
        F.count(F.when(t.isNull(), 1)).alias("null_readings"),
        F.min(t).alias("min_temp"), F.max(t).alias("max_temp"), exact_avg(t).alias("avg_temp"),
        F.count(F.when(t < 32.0, 1)).alias("freezing_readings"))


# -- alarms, gate, lateness --------------------------------------------------

def rising_temperature_alerts(spark: SparkSession, folder: str, duration="1 second") -> DataFrame:
    alerts = rising_alerts(readings(spark, folder), "sensor_id", "temperature", "ts",
                           "reading_id", duration)
    return alerts.select("sensor_id", "alert_ts", rise_message("sensor_id").alias("message"))


def switch_gate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return gate_open(readings(spark, folder), read_table(spark, folder, "switch_events"))


def late_row_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the ascending watermark of arrival order and its branch."""
    marked = watermark_ascending(readings(spark, folder), "ts", ["arrival", "reading_id"])
    return marked.select("reading_id", "sensor_id", "ts", "arrival", "watermark",
                         F.when(late_flag(), "late").otherwise("main").alias("branch"))


def late_row_split_job(spark: SparkSession, folder: str, output: str) -> None:
    """Write the main and late branches to separate folders under ``output``."""
    late_row_split(spark, folder).write.mode("overwrite").partitionBy("branch").parquet(output)


_R = ("SELECT reading_id, sensor_id, ts AT TIME ZONE 'UTC' AS ts, temperature, "
      "arrival AT TIME ZONE 'UTC' AS arrival FROM sensor_readings")

def sensor_outlier_readings(spark: SparkSession, folder: str, width: int = 20, times: float = 4.0,
                            block: int = 10_000) -> DataFrame:
    """Readings that differ from the mean of the sensor's ``width`` readings before them by
    more than ``times`` their standard deviation.

    Readings are numbered per sensor and judged in blocks of ``block``, each of which also
    gets the last readings of the block before, so a busy sensor is spread over many tasks."""
    rows = read_table(spark, folder, "sensor_readings").select("reading_id", "sensor_id", "ts", "temperature").where(
        "temperature IS NOT NULL AND NOT isnan(temperature) AND abs(temperature) < double('Infinity')").distinct()
    order = ["ts", "reading_id", "temperature"]
    rows = keyed_running_before(rows, "sensor_id", "ts", order, sums={"place": F.lit(1)}, bucket="1 hour")
    home = F.floor(F.col("place") / block)
    rows = rows.withColumn("home", home).withColumn("block", F.explode(F.array_distinct(F.array(
        home, F.floor((F.col("place") + width) / block)))))
    before = Window.partitionBy("sensor_id", "block").orderBy("place").rowsBetween(-width, -1)
    value = F.col("temperature")
    judged = rows.select("*", F.avg(value).over(before).alias("mean"), F.stddev_pop(value).over(before).alias("deviation"),
                         F.min(value).over(before).alias("low"), F.max(value).over(before).alias("high"))
    # Equal readings have no spread at all, whatever the rounding of their mean.
    level = F.col("low") == F.col("high")
    judged = judged.where((F.col("block") == F.col("home")) & (F.col("place") >= width)).select(
        "reading_id", "sensor_id", "ts", "temperature", F.when(level, F.col("low")).otherwise(F.col("mean")).alias("expected"),
        F.when(level, 0.0).otherwise(F.col("deviation")).alias("spread"))
    return judged.where(F.abs(value - F.col("expected")) > times * F.col("spread"))


SENSOR_OUTLIER_READINGS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, sensor_id, ts, temperature FROM sensor_readings WHERE isfinite(temperature)),
j AS (SELECT *, count(*) OVER w AS n, min(temperature) OVER w AS low, max(temperature) OVER w AS high,
             avg(temperature) OVER w AS mean, stddev_pop(temperature) OVER w AS deviation
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id, temperature ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT reading_id, sensor_id, ts AT TIME ZONE 'UTC' AS ts, temperature,
       CASE WHEN low = high THEN low ELSE mean END AS expected, CASE WHEN low = high THEN 0 ELSE deviation END AS spread
FROM j WHERE n = 20 AND CASE WHEN low = high THEN temperature <> low ELSE abs(temperature - mean) > 4 * deviation END
"""

READINGS_ABOVE_THRESHOLD_SQL = f"SELECT * FROM ({_R}) WHERE temperature > 20.0"
EVEN_SENSOR_READINGS_SQL = f"""
SELECT * FROM ({_R})
WHERE coalesce(regexp_full_match(split_part(sensor_id, '_', 2), '[+-]?[0-9]*[02468]'), false)
  AND len(string_split(sensor_id, '_')) >= 2
"""
SHARD_READINGS_SQL = f"""
SELECT CAST(reading_id % 2 AS INTEGER) AS shard, reading_id, sensor_id, ts, temperature
FROM ({_R}) WHERE reading_id % 2 >= 0
"""
SPLIT_SELECT_READINGS_SQL = f"""
SELECT reading_id, sensor_id, ts, temperature, ['large'] AS labels FROM ({_R})
WHERE temperature > 4
"""
FREEZING_ALARMS_SQL = f"""
SELECT reading_id, sensor_id, ts, temperature, 'Freezing Alarm for ' || sensor_id AS message
FROM ({_R}) WHERE temperature < 32.0
"""


def _win_sql(col: str, size_us: int) -> str:
    return window_start_sql(f"epoch_us({col})", size_us)


SENSOR_WINDOW_MIN_MAX_SQL = f"""
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       make_timestamp({_win_sql("ts", 5_000_000)} + 5000000) AS window_end
FROM ({_R}) WHERE temperature IS NOT NULL GROUP BY sensor_id, window_end
"""
SENSOR_WINDOW_AVG_SQL = f"""
SELECT sensor_id, make_timestamp({_win_sql("ts", 15_000_000)} + 15000000) AS window_end,
       count(*) AS reading_count, avg(CAST(temperature AS DECIMAL(38,18)))::DOUBLE AS avg_temp
FROM ({_R}) WHERE temperature IS NOT NULL GROUP BY sensor_id, window_end
"""
SENSOR_WINDOW_MIN_SQL = f"""
SELECT sensor_id, make_timestamp({_win_sql("ts", 15_000_000)} + 15000000) AS window_end,
       min(temperature) AS min_temp
FROM ({_R}) WHERE temperature IS NOT NULL GROUP BY sensor_id, window_end
"""
SENSOR_WINDOW_SUM_FIRST_SQL = f"""
SELECT sensor_id, make_timestamp({_win_sql("ts", 10_000_000)} + 10000000) AS window_end,
       sum(CAST(temperature AS DECIMAL(38,18)))::DOUBLE AS temp_sum,
       arg_min(reading_id, (arrival, reading_id)) AS first_reading_id,
       arg_min(ts, (arrival, reading_id)) AS first_ts
FROM ({_R}) GROUP BY sensor_id, window_end
"""
ARRIVAL_TIME_WINDOW_COUNTS_SQL = f"""
SELECT sensor_id, make_timestamp({_win_sql("arrival", 15_000_000)} + 15000000) AS window_end,
       count(*) AS reading_count, avg(CAST(temperature AS DECIMAL(38,18)))::DOUBLE AS avg_temp
FROM ({_R}) GROUP BY sensor_id, window_end
"""
ARRIVAL_TIME_MIN_MAX_SQL = f"""
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       make_timestamp({_win_sql("arrival", 5_000_000)} + 5000000) AS window_end
FROM ({_R}) WHERE temperature IS NOT NULL GROUP BY sensor_id, window_end
"""
SENSOR_HOURLY_PROFILE_SQL = f"""
SELECT sensor_id, make_timestamp({_win_sql("ts", 3_600_000_000)}) AS window_start,
       count(DISTINCT reading_id) AS readings,
       count(*) FILTER (WHERE temperature IS NULL) AS null_readings,
       min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(CAST(temperature AS DECIMAL(38,18)))::DOUBLE AS avg_temp,
       count(*) FILTER (WHERE temperature < 32.0) AS freezing_readings
FROM (SELECT DISTINCT reading_id, sensor_id, ts, temperature FROM ({_R}))
GROUP BY sensor_id, window_start
"""
SWITCH_GATE_READINGS_SQL = f"""
SELECT r.* FROM ({_R}) r
WHERE EXISTS (SELECT 1 FROM switch_events s
              WHERE s.sensor_id = r.sensor_id AND s.duration_ms > 0
                AND s.ts AT TIME ZONE 'UTC' <= r.ts
                AND epoch_us(r.ts) < epoch_us(s.ts AT TIME ZONE 'UTC') + s.duration_ms * 1000)
"""
LATE_ROW_SPLIT_SQL = f"""
WITH o AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY arrival, reading_id
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS prior
           FROM ({_R}))
SELECT reading_id, sensor_id, ts, arrival, make_timestamp(prior - 1000) AS watermark,
       CASE WHEN epoch_us(ts) < prior - 1000 THEN 'late' ELSE 'main' END AS branch
FROM o
"""

SENSOR_GAP_REPORT_SQL = """
SELECT sensor_id, before AT TIME ZONE 'UTC' AS gap_start, ts AT TIME ZONE 'UTC' AS gap_end,
       (epoch_us(ts) - epoch_us(before)) // 1000 AS gap_ms
FROM (SELECT sensor_id, ts, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS before FROM sensor_readings)
WHERE ts - before > INTERVAL 3 MINUTE
"""
