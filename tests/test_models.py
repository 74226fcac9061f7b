"""The set-based alert and reconciliation plans against sequential models,
on the tables and on random small inputs."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.alerts import rising_alerts
from eventide.operators.reconcile import reconcile
from eventide.plans import payments, sensors
from models import reconcile_model, rising_alerts_model

EPOCH = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def _ts(ms):
    return (EPOCH + dt.timedelta(milliseconds=ms)).replace(tzinfo=None)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rising_alerts_follow_model(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    r = sensors.readings(spark, folder).select(
        "sensor_id", F.unix_micros("ts").alias("t"), "reading_id", "temperature").collect()
    want = rising_alerts_model([tuple(x) for x in r])
    got = sorted((x[0], x[1]) for x in sensors.rising_temperature_alerts(spark, folder)
                 .select("sensor_id", F.unix_micros("alert_ts")).collect())
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reconciliation_follows_model(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    p = payments.payments(spark, folder).select("tx_id", "event_id", F.unix_micros("ts")).collect()
    rc = payments.receipts(spark, folder).select("tx_id", "pay_channel", F.unix_micros("ts")).collect()
    want = reconcile_model([tuple(x) for x in p], [tuple(x) for x in rc])
    got = payments.tx_reconciliation_job(spark, folder).select(
        "status", "tx_id", "pay_event_id", F.unix_micros("pay_ts"), F.unix_micros("receipt_ts"),
        "pay_channel").collect()
    got = sorted([tuple(x) for x in got], key=lambda r: tuple((v is None, v) for v in r))
    assert got == want


readings_st = st.lists(st.tuples(st.sampled_from(["s1", "s2"]), st.integers(0, 30).map(lambda n: n * 200),
                                 st.one_of(st.none(), st.integers(0, 4).map(float))),
                       min_size=1, max_size=25)


def test_rise_after_a_fall_in_the_same_millisecond(spark):
    data = [("s", i, _ts(ms), v) for i, (ms, v) in enumerate([(0, 10.0), (100, 11.0), (100, 9.0), (150, 12.0)])]
    df = spark.createDataFrame(data, "sensor_id string, reading_id long, ts timestamp, temperature double")
    got = rising_alerts(df, "sensor_id", "temperature", "ts", "reading_id").collect()
    assert [r.alert_ts for r in got] == [_ts(1150)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings_st)
def test_rising_alerts_random(spark, rows):
    data = [(k, i, _ts(ms), v) for i, (k, ms, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "sensor_id string, reading_id long, ts timestamp, temperature double")
    got = sorted((x[0], x[1]) for x in rising_alerts(df, "sensor_id", "temperature", "ts",
                                                    "reading_id", "1 second", bucket="2 seconds")
                 .select("sensor_id", F.unix_micros("alert_ts")).collect())
    model_rows = [(k, int(_ts(ms).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000), i, v)
                  for i, (k, ms, v) in enumerate(rows)]
    assert got == rising_alerts_model(model_rows)


events_st = st.lists(st.tuples(st.sampled_from(["p", "r"]), st.sampled_from(["t1", "t2"]),
                               st.integers(0, 20).map(lambda s: s * 1000),
                               st.sampled_from(["card", "bank", None])),
                     min_size=1, max_size=14)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_st)
def test_reconcile_random(spark, events):
    pays = [(tx, i, _ts(ms)) for i, (kind, tx, ms, _) in enumerate(events) if kind == "p"]
    recs = [(tx, ch, _ts(ms)) for kind, tx, ms, ch in events if kind == "r"]
    p = spark.createDataFrame(pays, "tx_id string, event_id long, ts timestamp")
    r = spark.createDataFrame(recs, "tx_id string, pay_channel string, ts timestamp")
    got = reconcile(p, r, "tx_id", "5 seconds", bucket="3 seconds").select(
        "status", "tx_id", "pay_event_id", F.unix_micros("pay_ts"), F.unix_micros("receipt_ts"),
        "pay_channel").collect()
    got = sorted([tuple(x) for x in got], key=lambda t: tuple((v is None, v) for v in t))

    def us(d):
        return int(d.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)

    want = reconcile_model([(a, b, us(c)) for a, b, c in pays], [(a, b, us(c)) for a, b, c in recs])
    assert got == want
