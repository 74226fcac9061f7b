"""The daily item summary, loaded in batches of different sizes and repeated."""

import os

from compare import compare, duck_connection
from eventide.plans import clickstream, rollup
from eventide.sources.tables import read_table


def test_summary_is_the_same_however_the_log_is_cut(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    lines = read_table(spark, folder, "behavior_lines")
    last = lines.agg({"line_no": "max"}).first()[0]
    for name, cuts in (("one", [last]), ("many", [last // 5, last // 5, last // 2, last, last // 3])):
        target = str(tmp_path / name)
        for i, cut in enumerate(cuts):
            rollup.load_lines(lines.where(f"line_no <= {cut}"), target)
            if i == 2:  # a load that broke off before it was listed, with made-up content
                spark.range(5).selectExpr("date'2020-01-01' day", "id item_id", "id user_id", "id page_views", "id cart_adds",
                                          "id favourites", "id purchases").write.parquet(f"{target}/parts/after={cut}")
        got, want = compare(rollup.item_days(spark, target), duck_connection(folder), rollup.ITEM_DAYS_SQL)
        assert got == want
        rejected = spark.read.parquet(f"{target}/rejected").count()
        assert rejected == clickstream.behavior_line_quarantine(spark, folder).count() > 0


def test_summary_is_spread_over_tasks(spark, tmp_path):
    # A made-up log.
    lines = spark.range(1000).selectExpr("id AS line_no", "concat_ws(',', id % 7, id % 90, 1, 'pv', id * 60) AS line")
    rollup.load_lines(lines, str(tmp_path))
    days = rollup.item_days(spark, str(tmp_path))
    assert days.rdd.getNumPartitions() == 8
    assert days.agg({"page_views": "sum"}).first()[0] == 1000
