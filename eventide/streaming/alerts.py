"""Rising-value alerts from readings that arrive in any order, however late.

The alerts given so far always equal those of a table with the readings so far. A late
reading can therefore add alerts and refute others; the stream gives both as changes, and
the alerts that stand are those added more often than withdrawn. A key's readings are kept
by stretches of time, each with the alerts in it and what it hands on to the next one, so a
reading only brings up the stretches whose alerts it can change.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.functions.timecols import duration_us
from eventide.operators.alerts import RISE_MESSAGE_PREFIX, RISE_MESSAGE_SUFFIX
from eventide.session import ship_package
from eventide.streaming.process import prepare_state

STRETCH_US = 3_600_000_000
READING = np.dtype([("t", "<i8"), ("id", "<i8"), ("value", "<f8")])


def alerts_in(readings: np.ndarray, prev: float | None, deadline: int | None, duration: int):
    """The alerts that fire at these readings, and the last value and deadline after them."""
    fired = []
    for t, _, value in readings.tolist():
        if deadline is not None and deadline <= t:
            fired.append(deadline)
            deadline = None
        if prev is None or value < prev:
            deadline = None
        elif value > prev and deadline is None:
            deadline = t + duration
        prev = value
    return fired, prev, deadline


class AlertChanges(StatefulProcessor):
    def __init__(self, duration: int):
        self.duration = duration

    def init(self, handle) -> None:
        self.stretches = handle.getMapState("stretches", "start long",
                                            "readings binary, alerts binary, prev double, deadline long")
        self.starts = handle.getValueState("starts", "starts binary")

    def handleInputRows(self, key, rows, timerValues):
        parts = []
        for pdf in rows:
            part = np.zeros(len(pdf), READING)
            part["t"], part["id"], part["value"] = pdf["t"], pdf["reading_id"], pdf["value"]
            parts.append(part)
        self.loaded: dict = {}  # each stretch is fetched once
        new = np.concatenate(parts)
        homes = new["t"] // STRETCH_US
        starts = np.frombuffer(self.starts.get()[0], "<i8") if self.starts.exists() else np.zeros(0, np.int64)
        touched = np.unique(homes)
        known = np.union1d(starts, touched)
        if len(known) > len(starts):
            self.starts.update((known.astype("<i8").tobytes(),))
        # The deadline still pending after the last reading counts as an alert.
        before = {self.handed_on(starts[-1])[1]} if len(starts) else set()
        after: set = set()
        stored = set(starts.tolist())
        place = int(np.searchsorted(known, touched[0]))
        prev, deadline = self.handed_on(known[place - 1]) if place else (None, None)
        waiting = set(touched.tolist())
        while place < len(known):
            start = int(known[place])
            old = self.load(start) if start in stored else None
            held = np.frombuffer(old[0], READING) if old else new[:0]
            grows = start in waiting
            if grows:
                waiting.discard(start)
                held = np.concatenate([held, new[homes == start]])
                held.sort(order=["t", "id"])
            fired, prev, deadline = alerts_in(held, prev, deadline, self.duration)
            now = (held.tobytes(), np.array(fired, "<i8").tobytes(), prev, deadline)
            self.loaded[start] = now
            if grows or now[1:] != tuple(old[1:]):
                self.stretches.updateValue((start,), now)
            before.update(np.frombuffer(old[1], "<i8").tolist() if old else [])
            after.update(fired)
            place += 1
            if old and (prev, deadline) == (old[2], old[3]):
                # What follows stays as it is, up to the next stretch with new readings.
                if not waiting:
                    break
                place = int(np.searchsorted(known, min(waiting)))
                prev, deadline = self.handed_on(known[place - 1])
        after.add(self.handed_on(known[-1])[1])
        changes = [(t, 1) for t in after - before - {None}] + [(t, -1) for t in before - after - {None}]
        if changes:
            times, change = zip(*changes)
            yield pd.DataFrame({"key": key[0], "alert_ts": pd.to_datetime(list(times), unit="us"), "change": change})

    def load(self, start: int) -> tuple:
        if start not in self.loaded:
            self.loaded[start] = self.stretches.getValue((start,))
        return self.loaded[start]

    def handed_on(self, start) -> tuple:
        return tuple(self.load(int(start))[2:])

    def close(self) -> None:
        pass


def rising_alert_changes(readings: DataFrame, duration="1 second") -> DataFrame:
    """(sensor_id, alert_ts, message, change) for a stream of readings: 1 where an alert is
    added and -1 where it is withdrawn. All readings of a sensor stay in its state."""
    ship_package(readings.sparkSession)
    prepare_state(readings.sparkSession, AlertChanges)
    rows = readings.where("temperature IS NOT NULL").select(
        "sensor_id", F.unix_micros("ts").alias("t"), "reading_id", F.col("temperature").alias("value"))
    changes = rows.groupBy("sensor_id").transformWithStateInPandas(
        AlertChanges(duration_us(duration)), "key string, alert_ts timestamp, change int", "append", "None")
    message = F.concat(F.lit(RISE_MESSAGE_PREFIX), "key", F.lit(RISE_MESSAGE_SUFFIX))
    return changes.select(F.col("key").alias("sensor_id"), "alert_ts", message.alias("message"), "change")


def standing_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that no later reading has refuted, from the changes written so far."""
    return changes.groupBy("sensor_id", "alert_ts", "message").agg(F.sum("change").alias("times")).where(
        "times > 0").drop("times")
