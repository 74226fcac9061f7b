"""Hand-worked cases for the operators: boundaries, ties and the small
traces the jobs are defined by."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide.functions.hashing import bitmap_offset
from eventide.functions.text import space_tokens
from eventide.operators.joins import gate_open, interval_pairs
from eventide.operators.lateness import allowed_lateness_firings
from eventide.operators.patterns import consecutive_pattern, running_list
from eventide.operators.ranking import leaderboard_report, top_n
from eventide.operators.reconcile import reconcile
from eventide.operators.routing import even_id_part, split_select
from eventide.operators.watermarks import (
    counts_in_window, max_before, watermark_ascending, watermark_bounded,
)
from eventide.operators.windows import pane_sweep_counts, sliding_counts, with_tumbling_window
from eventide.plans.ads import blacklist_warnings, capped_clicks
from eventide.sources.parsers import parse_access_log, parse_user_behavior

T0 = dt.datetime(2025, 6, 2)


def at(seconds=0.0, ms=0):
    return T0 + dt.timedelta(seconds=seconds, milliseconds=ms)


def test_tokens_keep_leading_and_inner_empties(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("x\ty",)], "line string")
    got = [r[0] for r in df.select(space_tokens(F.col("line"))).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty"]]


def test_bitmap_offset_example(spark):
    df = spark.createDataFrame([("543462",)], "u string")
    assert df.select(bitmap_offset(F.col("u"))).first()[0] == 398203944


def test_tumbling_window_boundary(spark):
    df = spark.createDataFrame([(at(10),), (at(9.999),)], "ts timestamp")
    rows = with_tumbling_window(df, "ts", "10 seconds").orderBy("ts").collect()
    assert rows[0].window_start == at(0) and rows[1].window_start == at(10)


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(7, 2), (3, 2), (9, 1), (5, 1)], "item_id long, view_count long")
    df = df.withColumn("window_end", F.lit(at(3600)))
    ranked = top_n(df, ["window_end"], [F.desc("view_count"), F.asc("item_id")], 3)
    assert [r.item_id for r in ranked.orderBy("rank").collect()] == [3, 7, 5]


def test_report_layout(spark):
    df = spark.createDataFrame([(1, 3, 2)], "rank int, item_id long, view_count long")
    df = df.withColumn("window_end", F.lit(at(3600)))
    rep = leaderboard_report(df, "item_id", "view_count", "items").first().report
    assert rep == ("=" * 24 + "\n时间:2025-06-02 01:00:00.0\nNo1: 商品ID=3 浏览量=2\n"
                   + "=" * 24 + "\n")


def test_pane_sweep_equals_explode(spark):
    rows = [(at(s),) for s in (0, 0.5, 3, 7, 7, 12, 30, 31)]
    df = spark.createDataFrame(rows, "ts timestamp")
    a = sliding_counts(df, "ts", [], "10 seconds", "1 second", "n", method="explode")
    b = pane_sweep_counts(df, "ts", [], "10 seconds", "1 second", "n", bucket_windows=1)
    assert sorted(a.collect()) == sorted(b.collect())


def test_click_cap_and_warning(spark):
    clicks = [(i, "u", "ad_1", "p", "c", at(i)) for i in range(1, 14)]
    clicks.append((14, "u", "ad_1", "p", "c", T0 + dt.timedelta(days=1)))
    df = spark.createDataFrame(clicks, "click_id long, user_id string, ad_id string, "
                                       "province string, city string, ts timestamp")
    passed = sorted(r.click_id for r in capped_clicks(df, 10).collect())
    assert passed == list(range(1, 12)) + [14]
    warns = blacklist_warnings(df, 10).collect()
    assert len(warns) == 1 and warns[0].warn_ts == at(12)
    assert warns[0].msg == "Click over10times today"


def _logins(spark, rows):
    return spark.createDataFrame(rows, "login_id long, user_id string, ip string, "
                                       "event_type string, ts timestamp")


def test_fail_pairs_overlap_and_breaks(spark):
    df = _logins(spark, [(1, "1", "a", "fail", at(0)), (2, "1", "b", "fail", at(1)),
                         (3, "1", "c", "fail", at(2)), (4, "2", "d", "fail", at(0)),
                         (5, "2", "e", "success", at(1)), (6, "2", "f", "fail", at(2)),
                         (7, "3", "g", "fail", at(0)), (8, "3", "h", "fail", at(10))])
    m = consecutive_pattern(df, "user_id", ["ts", "login_id"],
                            [F.col("event_type") == "fail"] * 2, "10 seconds", carry=["login_id"])
    assert sorted((r.stage1_login_id, r.login_id) for r in m.collect()) == [(1, 2), (2, 3)]


def test_fail_patterns_spread_over_buckets(spark):
    rows = [(i, "1", f"a{i}", "fail" if i % 4 else "success", at(i * 3)) for i in range(40)]
    df = _logins(spark, rows)
    for stages in (2, 3):
        plain = consecutive_pattern(df, "user_id", ["ts", "login_id"],
                                    [F.col("event_type") == "fail"] * stages, "10 seconds",
                                    carry=["login_id"])
        spread = consecutive_pattern(df, "user_id", ["ts", "login_id"],
                                     [F.col("event_type") == "fail"] * stages, "10 seconds",
                                     carry=["login_id"], bucket="10 seconds")
        assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, spread.collect()))
        assert plain.count() > 0


def test_pattern_with_a_condition_for_each_stage(spark):
    """Two failures and then a success, across stretches of time, against a plain search."""
    rng = random.Random(3)
    rows = [(i, str(rng.randrange(3)), None, rng.choice(["fail", "fail", "success", None]), at(rng.randrange(400)))
            for i in range(600)]
    ok, fail = (F.col("event_type") == t for t in ("success", "fail"))
    found = consecutive_pattern(_logins(spark, rows), "user_id", ["ts", "login_id"], [fail, fail, ok], "10 seconds",
                                carry=["login_id"], bucket="20 seconds")
    want = []
    for user in "012":
        mine = sorted((r for r in rows if r[1] == user), key=lambda r: (r[4], r[0]))
        want += [(a[0], b[0], c[0]) for a, b, c in zip(mine, mine[1:], mine[2:])
                 if (a[3], b[3], c[3]) == ("fail", "fail", "success") and (c[4] - a[4]).total_seconds() < 10]
    assert sorted((r.stage1_login_id, r.stage2_login_id, r.login_id) for r in found.collect()) == sorted(want) != []


def test_running_list_keeps_nulls(spark):
    df = _logins(spark, [(1, "1", "a", "fail", at(0)), (2, "1", None, "fail", at(1)),
                         (3, "1", "a", "fail", at(2))])
    rows = running_list(df, "user_id", ["ts", "login_id"], "ip", "ips").orderBy("login_id").collect()
    assert [r.ips for r in rows] == [["a"], ["a", None], ["a", None, "a"]]


def test_interval_join_inclusive_tolerance(spark):
    pays = spark.createDataFrame([("1", 1, at(ms=1000))], "tx_id string, pay_event_id long, pay_ts timestamp")
    recs = spark.createDataFrame([("1", "x", at(ms=6000)), ("1", "y", at(ms=6001))],
                                 "tx_id string, pay_channel string, receipt_ts timestamp")
    pairs = interval_pairs(pays, recs, "tx_id", "pay_ts", "receipt_ts", "5 seconds").collect()
    assert [r.pay_channel for r in pairs] == ["x"]


def test_reconcile_supersedes_repeated_payment(spark):
    pays = spark.createDataFrame([("t", 1, at(0)), ("t", 2, at(4))],
                                 "tx_id string, event_id long, ts timestamp")
    recs = spark.createDataFrame([("t", "card", at(8))], "tx_id string, pay_channel string, ts timestamp")
    got = sorted((r.status, r.pay_event_id) for r in reconcile(pays, recs).collect())
    assert got == [("matched", 2), ("superseded", 1)]


def test_gate_example(spark):
    sw = spark.createDataFrame([("s", at(0), 10_000), ("s", at(2), 1_000), ("s", at(0), -5)],
                               "sensor_id string, ts timestamp, duration_ms long")
    rd = spark.createDataFrame([(1, "s", at(0)), (2, "s", at(5)), (3, "s", at(10)), (4, "t", at(1))],
                               "reading_id long, sensor_id string, ts timestamp")
    assert sorted(r.reading_id for r in gate_open(rd, sw, bucket="3 seconds").collect()) == [1, 2]


def test_watermark_trace(spark):
    # One key, 10 s windows, 5 s bounded delay; seconds after a base time.
    base = 1547718000
    ts = [200, 201, 300, 201, 209, 219, 301, 400]
    rows = [(i + 1, dt.datetime(2019, 1, 17) + dt.timedelta(seconds=base - 1547683200 + t))
            for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "arrival long, ts timestamp")
    marked = with_tumbling_window(watermark_bounded(df, "ts", ["arrival"], "5 seconds",
                                                    unique_order=True, buckets=3), "ts", "10 seconds")
    kept = marked.where(counts_in_window(F.col("window_end")))
    last = kept.groupBy("window_end").agg(F.max_by("ts", "arrival").alias("v")).orderBy("window_end")
    secs = [int(r.v.replace(tzinfo=dt.timezone.utc).timestamp()) - base for r in last.collect()]
    assert secs == [201, 301, 400]


def test_max_before_independent_of_buckets(spark):
    rows = [(i, (i * 7919) % 101) for i in range(300)] + [(150, 1000)]
    df = spark.createDataFrame(rows, "o long, v long")
    results = []
    for b in (1, 2, 7, 50):
        out = max_before(df, "v", ["o"], "m", buckets=b).select("o", "v", "m").collect()
        results.append(sorted(tuple(r) for r in out))
    assert all(r == results[0] for r in results)
    tied = [r for r in results[0] if r[0] == 150]
    assert {r[2] for r in tied} == {max(v for o, v in rows if o < 150)}


def test_max_before_ties_at_bucket_start(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 9, 7), (2, 9, 7), (3, 1, 1)], "o long, r long, v long")
    for b in (1, 2, 3):
        got = sorted(tuple(x) for x in max_before(df, "v", ["o", "r"], "p", buckets=b)
                     .select("o", "v", "p").collect())
        assert got == [(1, 5, None), (2, 7, 5), (2, 7, 5), (3, 1, 7)]


def test_allowed_lateness_example(spark):
    rows = [(i, at(s), "k") for i, s in enumerate([1, 12, 3, 16, 4])]
    df = spark.createDataFrame(rows, "arrival long, ts timestamp, key string")
    marked = with_tumbling_window(watermark_ascending(df, "ts", ["arrival"], unique_order=True),
                                  "ts", "10 seconds")
    fired = allowed_lateness_firings(marked, ["key"], ["arrival"], "5 seconds").collect()
    got = sorted((r.window_end, r.firing, r.label, r.row_count) for r in fired)
    assert got == [(at(10), 1, "first", 1), (at(10), 2, "second", 2), (at(20), 1, "first", 2)]


def test_split_select_and_even_ids(spark):
    df = spark.createDataFrame([(float(i), f"sensor_{i}") for i in range(1, 9)] + [(None, "sensor_x")],
                               "temperature double, sensor_id string")
    assert sorted(r.temperature for r in split_select(df).collect()) == [5.0, 6.0, 7.0, 8.0]
    even = sorted(r.sensor_id for r in df.where(even_id_part("sensor_id")).collect())
    assert even == ["sensor_2", "sensor_4", "sensor_6", "sensor_8"]


def test_behavior_parser_rejects_and_keeps(spark):
    # Made-up log lines covering the validity rules.
    lines = ["1,2,3,pv,5", "1,2,x,pv,5", "", "user_id,item_id,category_id,behavior,timestamp",
             "1;2;3;pv;5", "1,2,3, pv,5,extra", "+1,-2,3,,0", " 1,2,3,pv,5", "1,2,3,pv,5.5"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    good = parse_user_behavior(df, form="valid", keep=["line_no"]).orderBy("line_no").collect()
    assert [r.line_no for r in good] == [0, 5, 6]
    assert good[1].behavior == " pv" and good[2].user_id == 1 and good[2].item_id == -2
    bad = parse_user_behavior(df, form="rejected", keep=["line_no"]).collect()
    assert sorted(r.line_no for r in bad) == [1, 2, 3, 4, 7, 8]


def test_access_log_parser(spark):
    lines = ["208.115.111.72 - - 17/05/2015:11:05:15 +0000 GET /files/a.cpp",
             "1.2.3.4 - u 17/05/2015:19:05:15 +0800 POST /x?q=1",
             "1.2.3.4 - - 99/99/2025:00:00:00 +0000 GET /",
             "1.2.3.4 - - 17/05/2015:11:05:15 +0000 GET"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    good = parse_access_log(df, form="valid", keep=["line_no"]).orderBy("line_no").collect()
    assert [r.line_no for r in good] == [0, 1]
    assert good[0].ts == dt.datetime(2015, 5, 17, 11, 5, 15) == good[1].ts
    assert good[0].user_id == "-" and good[1].method == "POST"
