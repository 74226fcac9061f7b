"""Streams that are stopped and restarted after each piece of input, against batch results."""

import datetime as dt
import random

import pandas as pd
import pytest

from eventide.operators.alerts import rising_alerts
from eventide.operators.joins import interval_pairs
from eventide.operators.user_functions import co_process, keyed_process
from eventide.operators.windows import sliding_counts
from eventide.streaming.alerts import rising_alert_changes, standing_alerts
from eventide.streaming.joins import match_streams
from eventide.streaming.windows import sliding_counts_stream

READING = "reading_id long, sensor_id string, ts timestamp, temperature double"


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Each partition of a stateful step costs a worker in every batch."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def run_in_pieces(spark, folder, inputs, build):
    """Feed ``inputs``, a list of (schema, pieces), to the streaming query that ``build``
    makes of their streams. It stops after each piece and restarts from its checkpoint."""
    for i in range(len(inputs[0][1])):
        for k, (schema, pieces) in enumerate(inputs):
            spark.createDataFrame(pieces[i], schema).repartition(3).write.parquet(str(folder / f"in{k}/{i}"))
        streams = [spark.readStream.schema(schema).parquet(str(folder / f"in{k}/*")) for k, (schema, _) in enumerate(inputs)]
        (build(*streams).writeStream.format("parquet").option("path", str(folder / "out"))
         .option("checkpointLocation", str(folder / "state")).trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(str(folder / "out"))


def made_up_readings(count, keys=3, step=700):
    """Random walks with equal values, nulls and times that several readings share."""
    rng = random.Random(8)
    rows = [(i, f"s{rng.randrange(keys)}", dt.datetime(2025, 1, 1) + dt.timedelta(milliseconds=rng.randrange(count * step)),
             rng.choice([None, *map(float, range(6))])) for i in range(count)]
    return sorted(rows, key=lambda r: (r[2], r[0]))


def in_pieces(rows, count):
    return [rows[i * len(rows) // count:(i + 1) * len(rows) // count] for i in range(count)]


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def test_alerts_follow_readings_however_late(spark, tmp_path):
    rows = made_up_readings(900, step=200)
    late = rows[100:200] + rows[400:410]  # these come hours after all others
    early = [r for r in rows if r not in late]
    pieces = [early, late[:60], late[60:] + late[:5]]
    changes = run_in_pieces(spark, tmp_path, [(READING, pieces)], rising_alert_changes)
    want = rising_alerts(spark.createDataFrame(rows, READING), "sensor_id", "temperature", tiebreak="reading_id")
    assert rows_of(standing_alerts(changes).select("sensor_id", "alert_ts")) == rows_of(want)
    assert changes.where("change < 0").count() > 0


def test_process_function_on_table_and_stream(spark, tmp_path):
    def longest_silence(ctx, row):
        """Counts a key's rows and reports it when nothing comes for two seconds."""
        ctx.state["rows"] = ctx.state.get("rows", 0) + 1
        ctx.cancel_timers()
        ctx.timer(ctx.now + pd.Timedelta(seconds=2))
        if row["reading_id"] % 50 == 0:
            ctx.emit({"sensor_id": ctx.key, "ts": ctx.now, "rows": -ctx.state["rows"]})

    def report(ctx, when):
        ctx.emit({"sensor_id": ctx.key, "ts": when, "rows": ctx.state.pop("rows")})

    rows = made_up_readings(600)
    end = [(10_000 + i, f"s{i}", dt.datetime(2030, 1, 1 + i), 0.0) for i in range(4)]  # moves the watermark past all rows

    def process(frame):
        return keyed_process(frame, "sensor_id", ["ts", "reading_id"], "ts", longest_silence,
                             "sensor_id string, ts timestamp, rows long", report, delay="1 minute")

    random.Random(1).shuffle(rows[:100])
    got = run_in_pieces(spark, tmp_path, [(READING, [*in_pieces(rows, 2), end, [(20_000, "z", dt.datetime(2031, 1, 1), 0.0)]])], process)
    want = process(spark.createDataFrame(rows, READING))
    assert rows_of(got.where("year(ts) < 2029")) == rows_of(want)
    assert want.where("rows > 0").count() > 20


def test_two_input_function_on_tables_and_streams(spark, tmp_path):
    rows = made_up_readings(300)
    left, right = [r for r in rows if r[0] % 3 == 0], [r for r in rows if r[0] % 3]

    def follow(ctx, row):
        if row["_input"] == 0:
            ctx.state["last"] = row["reading_id"]
        elif "last" in ctx.state:
            ctx.emit({"reading_id": row["reading_id"], "after": ctx.state["last"]})

    def process(a, b):
        return co_process(a, b, "sensor_id", "ts", follow, "reading_id long, after long")

    end = [[(10_000, "z", dt.datetime(2030, 1, 1), 0.0)], [(10_001, "z", dt.datetime(2031, 1, 1), 0.0)]]
    inputs = [(READING, [*in_pieces(side, 2), *end]) for side in (left, right)]
    got = run_in_pieces(spark, tmp_path, inputs, process).where("reading_id < 10000")
    want = process(*[spark.createDataFrame(side, READING) for side in (left, right)])
    assert rows_of(got) == rows_of(want) != []


def test_sliding_counts(spark, tmp_path):
    rows = made_up_readings(200, step=9_000)
    end = [[(i, "z", dt.datetime(2030, 1, i), 0.0)] for i in (1, 2)]
    got = run_in_pieces(spark, tmp_path, [(READING, [*in_pieces(rows, 2), *end])],
                        lambda s: sliding_counts_stream(s, "ts", "2 minutes", "1 second"))
    want = sliding_counts(spark.createDataFrame(rows, READING), "ts", [], "2 minutes", "1 second", "event_count")
    assert rows_of(got.where("year(window_end) < 2029")) == rows_of(want)


def test_matched_and_unmatched_streams(spark, tmp_path):
    rng = random.Random(5)
    payment, receipt = "event_id long, tx_id string, ts timestamp", "tx_id string, pay_channel string, ts timestamp"

    def when():
        return dt.datetime(2025, 1, 1) + dt.timedelta(milliseconds=rng.randrange(0, 300_000, 500))

    pays = sorted([(i, f"t{rng.randrange(60)}", when()) for i in range(150)], key=lambda r: r[2])
    receipts = sorted([(f"t{rng.randrange(80)}", "card", when()) for _ in range(150)], key=lambda r: r[2])
    end = dt.datetime(2030, 1, 1), dt.datetime(2031, 1, 1)
    got = run_in_pieces(spark, tmp_path, [(payment, [*in_pieces(pays, 2), *([(-1, "end", t)] for t in end)]),
                                          (receipt, [*in_pieces(receipts, 2), *([("end", None, t)] for t in end)])],
                        match_streams).where("tx_id != 'end'")
    p = spark.createDataFrame(pays, payment).withColumnsRenamed({"event_id": "pay_event_id", "ts": "pay_ts"})
    r = spark.createDataFrame(receipts, receipt).withColumnRenamed("ts", "receipt_ts")
    pairs = interval_pairs(p, r, "tx_id", "pay_ts", "receipt_ts", "5 seconds")
    assert rows_of(got.where("pay_ts is not null and receipt_ts is not null")) == rows_of(pairs.select(got.columns)) != []
    alone = interval_pairs(p, r, "tx_id", "pay_ts", "receipt_ts", "5 seconds", "left_anti")
    assert rows_of(got.where("receipt_ts is null").select("pay_event_id")) == rows_of(alone.select("pay_event_id")) != []
    alone = interval_pairs(r, p, "tx_id", "receipt_ts", "pay_ts", "5 seconds", "left_anti")
    assert rows_of(got.where("pay_ts is null").select("tx_id", "receipt_ts")) == rows_of(alone.select("tx_id", "receipt_ts")) != []


def at(minutes):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)
