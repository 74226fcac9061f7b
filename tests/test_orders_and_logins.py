"""Order tracking, account takeovers and the traffic board."""

import datetime as dt
import os

from compare import compare, duck_connection
from eventide.operators.watermarks import watermark_bounded
from eventide.plans import logins
from eventide.sources.tables import read_table
from eventide.streaming.jobs import traffic_board, traffic_parts
from eventide.streaming.orders import order_status, order_steps
from test_streams import few_partitions, in_pieces, run_in_pieces


def at(seconds):
    return dt.datetime(2025, 1, 1) + dt.timedelta(seconds=seconds)


def test_takeovers_match_reference_sql(spark, data_root):
    for tables in ("sf0.01", "odd"):
        folder = os.path.join(data_root, tables)
        got, want = compare(logins.account_takeovers(read_table(spark, folder, "login_events")),
                            duck_connection(folder), logins.ACCOUNT_TAKEOVERS_SQL)
        assert got == want


def test_orders_are_confirmed_whichever_stream_comes_first(spark, tmp_path, few_partitions):
    # Made-up events: early and late receipts, a shared and an empty transaction, repeated rows.
    events = [("o1", "create", None, at(0)), ("o1", "pay", "t1", at(5)), ("o1", "pay", "t1", at(5)), ("o2", "create", "", at(6)),
              ("o3", "pay", "t2", at(7)), ("o4", "pay", "t2", at(8)), ("o4", "pay", "t3", at(9)), ("o5", "pay", "", at(9)),
              ("o6", "PAY", "t1", at(9)), ("o7", "pay", "t9", at(10))]
    receipts = [("t2", at(1)), ("", at(2)), ("t9", at(50)), ("t3", at(60)), ("t2", at(70)), ("t9", at(40))]
    steps = run_in_pieces(spark, tmp_path, [
        ("order_id string, event_type string, tx_id string, ts timestamp", in_pieces(events, 2)),
        ("tx_id string, ts timestamp", in_pieces(receipts, 2))], order_steps)
    assert sorted(map(tuple, order_status(steps).collect())) == [
        ("o1", "paid", at(0), at(5), None, 1), ("o2", "created", at(6), None, None, 0),
        ("o3", "confirmed", None, at(7), at(1), 1), ("o4", "confirmed", None, at(8), at(1), 2),
        ("o7", "confirmed", None, at(10), at(40), 1)]


def test_confirmations_need_no_python_function(spark, tmp_path, capsys):
    events = spark.readStream.schema("order_id string, event_type string, tx_id string, ts timestamp").parquet(str(tmp_path))
    receipts = spark.readStream.schema("tx_id string, ts timestamp").parquet(str(tmp_path))
    order_steps(events, receipts).explain()
    plan = capsys.readouterr().out
    assert "StreamingSymmetricHashJoin" in plan and "Pandas" not in plan


def test_traffic_board(spark):
    # Made-up requests of one address; the fourth minute is still open.
    rows = [(i, "a", at(t)) for i, t in enumerate([10, 66, 5, 70, 20, 185])]
    tagged = watermark_bounded(spark.createDataFrame(rows, "line_no long, ip string, ts timestamp"), "ts", ["line_no"])
    parts = traffic_parts(tagged)
    closed = [(at(0), 2, 1, 1, 1), (at(60), 2, 1, 0, 0)]
    assert sorted(map(tuple, traffic_board(parts).collect())) == closed
    assert sorted(map(tuple, traffic_board(parts, ended=True).collect())) == [*closed, (at(180), 1, 1, 0, 0)]
