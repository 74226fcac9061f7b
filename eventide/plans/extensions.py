"""Jobs written against the user-function extension points, over
``sensor_readings`` (and ``switch_events``): each shows one extension point
with a realistic caller function. Two of them restate built-in jobs (rising
alerts, the switch gate) as process functions, so their output can be
checked against those jobs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eventide.operators.alerts import RISE_MESSAGE_PREFIX, RISE_MESSAGE_SUFFIX
from eventide.operators.user_functions import (
    co_process, flat_map_rows, keyed_process, map_rows, window_aggregate, window_apply,
)
from eventide.plans.sensors import readings
from eventide.sources.tables import read_table


def user_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings converted to Celsius with a per-task calibration table; rows
    without a temperature are filtered out."""

    def setup():
        return {"offset": 32.0, "scale": 5.0 / 9.0}

    def to_celsius(pdf: pd.DataFrame, cal) -> pd.DataFrame:
        pdf = pdf[pdf["temperature"].notna()]
        return pdf.assign(temperature_c=(pdf["temperature"] - cal["offset"]) * cal["scale"])

    return map_rows(readings(spark, folder), to_celsius,
                    "reading_id long, sensor_id string, ts timestamp, temperature_c double",
                    setup=setup)


def user_flat_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading on the main branch, plus a 'freezing' side-output row for
    each reading below 32 degrees."""

    def split(batch: pd.DataFrame):
        yield batch.assign(tag="main")
        yield batch[batch["temperature"] < 32.0].assign(tag="freezing")

    return flat_map_rows(readings(spark, folder).drop("arrival"), split,
                         "tag string, reading_id long, sensor_id string, ts timestamp, "
                         "temperature double")


def user_window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor and 15-second window from a (sum, count)
    accumulator, with a finisher that reports the window bounds."""
    df = readings(spark, folder).where("temperature IS NOT NULL")
    return window_aggregate(
        df, ["sensor_id"], "ts", "15 seconds",
        create=lambda: (0.0, 0),
        add=lambda acc, rows: (acc[0] + rows["temperature"].sum(), acc[1] + len(rows["temperature"])),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        result=lambda acc: (acc[0] / acc[1], acc[1]),
        finisher=lambda key, start, end, v: {"sensor_id": key["sensor_id"], "window_start": start,
                                             "window_end": end, "avg_temp": v[0],
                                             "readings": v[1]},
        schema="sensor_id string, window_start timestamp, window_end timestamp, "
               "avg_temp double, readings long")


def user_window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest temperature per sensor and 5-second window from a
    function that sees all of the window's readings."""
    df = readings(spark, folder).where("temperature IS NOT NULL")

    def extremes(pdf: pd.DataFrame) -> dict:
        t = pdf["temperature"].to_numpy()
        return {"sensor_id": pdf["sensor_id"].iat[0], "min_temp": t.min(), "max_temp": t.max(),
                "window_end": pdf["window_end"].iat[0]}

    return window_apply(df, ["sensor_id"], "ts", "5 seconds", extremes,
                        "sensor_id string, min_temp double, max_temp double, "
                        "window_end timestamp")


def user_keyed_process(spark: SparkSession, folder: str) -> DataFrame:
    """Rising-temperature alerts as a keyed process function with one
    deadline timer per sensor (equal to ``rising_temperature_alerts``)."""
    second = pd.Timedelta(seconds=1)

    def on_row(ctx, row):
        prev = ctx.state.get("prev")
        v = row["temperature"]
        if prev is None or v < prev:
            ctx.cancel_timers()
            ctx.state["deadline"] = None
        elif v > prev and ctx.state.get("deadline") is None:
            ctx.state["deadline"] = ctx.now + second
            ctx.timer(ctx.state["deadline"])
        ctx.state["prev"] = v

    def on_timer(ctx, t):
        ctx.state["deadline"] = None
        ctx.emit({"sensor_id": ctx.key, "alert_ts": t,
                  "message": RISE_MESSAGE_PREFIX + ctx.key + RISE_MESSAGE_SUFFIX})

    df = readings(spark, folder).where("temperature IS NOT NULL")
    return keyed_process(df, "sensor_id", ["ts", "reading_id"], "ts", on_row,
                         "sensor_id string, alert_ts timestamp, message string", on_timer)


def user_co_process(spark: SparkSession, folder: str) -> DataFrame:
    """The switch gate as a two-input process function: switches (first at
    equal times) extend the sensor's opening, readings pass while it is open
    (equal to ``switch_gate_readings``)."""

    def on_row(ctx, row):
        if row["_input"] == 0:
            d = row["duration_ms"]
            if d is not None and not pd.isna(d) and d > 0:
                until = row["ts"] + pd.Timedelta(milliseconds=int(d))
                current = ctx.state.get("until")
                ctx.state["until"] = until if current is None else max(current, until)
        else:
            until = ctx.state.get("until")
            if until is not None and row["ts"] < until:
                ctx.emit({c: row[c] for c in ("reading_id", "sensor_id", "ts", "temperature",
                                              "arrival")})

    switches = read_table(spark, folder, "switch_events").select("sensor_id", "ts", "duration_ms")
    return co_process(switches, readings(spark, folder), "sensor_id", "ts", on_row,
                      "reading_id long, sensor_id string, ts timestamp, temperature double, "
                      "arrival timestamp")
