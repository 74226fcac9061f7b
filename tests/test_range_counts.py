"""Counts per sliding window from the range of windows that each row counts in."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.watermarks import counts_in_window, watermark_ascending
from eventide.operators.ranking import top_n
from eventide.operators.windows import range_counts, top_counts, window_range, with_sliding_windows
from eventide.session import default_buckets


@pytest.mark.parametrize("size, slide", [("60 seconds", "5 seconds"), ("7 seconds", "3 seconds"), ("2 seconds", "5 seconds")])
def test_late_rows_count_in_open_windows_only(spark, size, slide):
    rng = random.Random(2)
    # Times on both sides of the epoch, up to a minute and a half late.
    rows = [(i, rng.choice(["a", "b", None]), dt.datetime(1969, 12, 31, 23, 30) + dt.timedelta(seconds=i * 5 - rng.choice([0, 0, 1, 30, 90])))
            for i in range(800)]
    marked = watermark_ascending(spark.createDataFrame(rows, "i long, k string, ts timestamp"), "ts", ["i"])
    pairs = with_sliding_windows(marked, "ts", size, slide).where(counts_in_window(F.col("window_end")))
    want = pairs.groupBy("window_start", "window_end", "k").agg(F.count("*").alias("n"))
    ranges = marked.select(*window_range("ts", size, slide, F.col("watermark")), "k")
    got = range_counts(ranges, ["k"], size, slide, "n")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


@pytest.mark.parametrize("group", [[], ["g"]])
def test_best_of_every_window(spark, group):
    rng = random.Random(3)
    # Few times and skewed items, so that many counts tie.
    rows = [(rng.randrange(3), int(rng.expovariate(0.1)), dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 3000, 7)))
            for _ in range(3000)]
    ranges = spark.createDataFrame(rows, "g int, item long, ts timestamp").select(*window_range("ts", "60 minutes", "5 minutes"), "g", "item")
    counts = range_counts(ranges, [*group, "item"], "60 minutes", "5 minutes", "n")
    want = top_n(counts, ["window_end", *group], [F.desc("n"), F.asc("item")], 3)
    got = top_counts(ranges, group, "item", "60 minutes", "5 minutes", 3, "n", parts=4, buckets=5)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect())) != []


def test_buckets_keep_their_size(spark):
    assert default_buckets(spark) == 8
    assert default_buckets(spark, 100_000_000) == 200
