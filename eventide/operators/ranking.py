"""Top-N per group and leaderboard reports.

``row_number() <= n`` over a partition is planned by Spark as a
``WindowGroupLimit``: each map task keeps only its own top ``n`` per group
before the shuffle, so a group with millions of candidates ships ``n`` rows
per task, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import format_report


def top_n(df: DataFrame, partition_cols: list[str], order_cols: list[Column],
          n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each partition by ``order_cols``, ranked from 1."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


# Report layouts: rule character and width, header label, line template and
# trailer. Items: 24 '=' and '时间:'; URLs: 36 '=', a full-width colon and a
# blank line at the end.
REPORT_STYLES = {
    "items": {"rule": "=" * 24, "header": "时间:", "line": "No%d: 商品ID=%s 浏览量=%d",
              "trailer": "\n"},
    "urls": {"rule": "=" * 36, "header": "时间：", "line": "No%d: URL=%s  流量=%d",
             "trailer": "\n\n"},
}


def leaderboard_report(ranked: DataFrame, key_col: str, count_col: str,
                       style: str = "items", group_col: str = "window_end",
                       rank_col: str = "rank") -> DataFrame:
    """One multi-line text report per window from ranked rows.

    Every line ends in a newline; the time printed is the window end. The
    per-window list holds at most ``n`` ranked rows, so it is bounded.
    """
    s = REPORT_STYLES[style]
    entry = F.struct(F.col(rank_col).alias("r"), F.col(key_col).cast("string").alias("k"),
                     F.col(count_col).alias("c"))
    grouped = ranked.groupBy(group_col).agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
    lines = F.array_join(F.transform(
        F.col("_rows"),
        lambda x: F.concat(F.format_string(s["line"], x["r"], x["k"], x["c"]), F.lit("\n"))), "")
    report = F.concat(F.lit(s["rule"] + "\n" + s["header"]), format_report(F.col(group_col)),
                      F.lit("\n"), lines, F.lit(s["rule"] + s["trailer"]))
    return grouped.select(group_col, report.alias("report"))
