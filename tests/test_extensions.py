"""The user-function extension points, checked against built-in jobs that
compute the same result."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.operators import user_functions
from eventide.operators.user_functions import flat_map_rows, map_rows, window_apply
from eventide.plans import extensions, sensors


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_keyed_process_restates_rising_alerts(spark, folder):
    assert _rows(extensions.user_keyed_process(spark, folder)) == \
        _rows(sensors.rising_temperature_alerts(spark, folder))


def test_co_process_restates_gate(spark, folder):
    assert _rows(extensions.user_co_process(spark, folder)) == \
        _rows(sensors.switch_gate_readings(spark, folder))


def test_window_aggregate_equals_average(spark, folder):
    a = {(r.sensor_id, r.window_end): (round(r.avg_temp, 6), r.readings)
         for r in extensions.user_window_aggregate(spark, folder).collect()}
    b = {(r.sensor_id, r.window_end): (round(r.avg_temp, 6), r.reading_count)
         for r in sensors.sensor_window_avg(spark, folder).collect()}
    assert a == b


def test_window_apply_equals_min_max(spark, folder):
    assert _rows(extensions.user_window_apply(spark, folder)) == \
        _rows(sensors.sensor_window_min_max(spark, folder))


def test_flat_map_side_output_equals_alarms(spark, folder):
    out = extensions.user_flat_map_rows(spark, folder)
    assert out.where("tag = 'main'").count() == sensors.readings(spark, folder).count()
    assert out.where("tag = 'freezing'").count() == sensors.freezing_alarms(spark, folder).count()


def test_map_rows_setup_and_teardown_run_per_task(spark, tmp_path):
    df = spark.range(0, 100, numPartitions=4).withColumn("x", F.col("id") * 2)
    folder = str(tmp_path)

    def setup():
        return uuid.uuid4().hex

    def fn(pdf, mark):
        return pdf.assign(y=pdf["x"] + 1)[pdf["id"] % 2 == 0]

    def teardown(mark):
        open(os.path.join(folder, mark), "w").close()

    out = map_rows(df, fn, "id long, y long", setup=setup, teardown=teardown)
    assert sorted(r.y for r in out.collect()) == [2 * i + 1 for i in range(0, 100, 2)]
    assert len(os.listdir(folder)) == 4


def test_flat_map_rows_zero_or_more(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "n long")
    out = flat_map_rows(df, lambda batch: [batch[batch["n"] > k] for k in (1, 2)], "n long")
    assert sorted(r.n for r in out.collect()) == [2, 3, 3]


def test_windows_that_span_batches(spark):
    """Each window's rows reach the function together, also for a null key."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.range(400).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k"), "id",
                                     F.timestamp_seconds(F.floor(F.col("id") / 150) * 60).alias("ts"))
        out = window_apply(df, ["k"], "ts", "1 minute", lambda rows: {"k": rows["k"].iat[0], "n": len(rows), "total": rows["id"].sum()},
                           "k double, n long, total long")
        want = df.groupBy("k", "ts").agg(F.count("*").alias("n"), F.sum("id").alias("total"))
        assert sorted((r.n, r.total) for r in out.collect()) == sorted((r.n, r.total) for r in want.collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_window_aggregate_holds_few_accumulators(spark, monkeypatch):
    monkeypatch.setattr(user_functions, "HELD_GROUPS", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rows = spark.range(0, 200, 1, 2).selectExpr("if(id % 3 = 0, null, id % 3) AS k", "timestamp_seconds(id % 7 * 10) AS ts", "id AS v")
    try:
        got = user_functions.window_aggregate(
            rows, ["k"], "ts", "10 seconds", create=lambda: 0, add=lambda acc, r: acc + int(r["v"].sum()),
            merge=lambda a, b: a + b, result=lambda acc: acc,
            schema="k long, window_start timestamp, window_end timestamp, value long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = rows.groupBy("k", "ts").agg({"v": "sum"}).collect()
    assert sorted((str(r.k), r.window_start, r.value) for r in got) == sorted((str(r.k), r.ts, r[2]) for r in want)
