"""Lines at the edges of what the parsers accept; all are made up for the test."""

from eventide.operators.windows import with_sliding_windows, with_tumbling_window
from eventide.sources.parsers import MAX_EPOCH_SECONDS, parse_keyed_times, parse_user_behavior

LONG = 2 ** 63
EPOCHS = {-LONG: False, LONG - 1: False, MAX_EPOCH_SECONDS: True, -MAX_EPOCH_SECONDS: True,
          MAX_EPOCH_SECONDS + 1: False, 9_223_372_036_853: False, 0: True}


def test_epochs_of_any_size(spark):
    lines = spark.createDataFrame([(f"1,2,3,pv,{e}", f"k {e}") for e in EPOCHS], "line string, keyed string")
    for parsed in (parse_user_behavior(lines.select("line")), parse_keyed_times(lines.selectExpr("keyed AS line"))):
        assert [r.valid for r in parsed.select("valid").collect()] == list(EPOCHS.values())
        rows = parsed.where("valid")
        windows = with_sliding_windows(with_tumbling_window(rows, "ts", "1 hour", "a", "b"), "ts", "1 hour", "5 minutes")
        assert windows.where("a <= ts AND ts < b AND window_start <= ts AND ts < window_end").count() == 36


def test_characters_after_the_number(spark):
    lines = spark.createDataFrame([("1,2,3,pv,5\r",), ("1,2,3,pv,5\n",), ("1,2,3,pv,5 ",), ("1,2,3,pv,5",)], "line string")
    assert [r.line for r in parse_user_behavior(lines, form="rejected", keep=["line"]).collect()] == [
        "1,2,3,pv,5\r", "1,2,3,pv,5\n", "1,2,3,pv,5 "]
