"""A daily summary per item that grows with the behaviour log.

Each load reads only the lines after those loaded before, and adds what they say about each
day, item and user to the summary's folder. Days are corrected by late rows without reading
old lines again. A load counts once it is listed in ``loads``; one that failed is replaced by
the next, and a batch that is loaded again has no new lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import utc_day
from eventide.plans.inputs import BEHAVIOR_ROWS_SQL
from eventide.plans.visits import COUNTED
from eventide.session import default_buckets
from eventide.sources.parsers import parse_user_behavior
from eventide.sources.tables import read_if_written


def load_lines(lines: DataFrame, target: str) -> None:
    """Add the new ones of ``lines`` (line_no, line) to the summary in ``target``. Batches
    come in ``line_no`` order; lines that do not parse go to ``<target>/rejected``."""
    spark = lines.sparkSession
    loads = read_if_written(spark, f"{target}/loads")
    loaded = None if loads is None else loads.agg(F.max("last")).first()[0]
    new = lines if loaded is None else lines.where(F.col("line_no") > loaded)
    last, count = new.agg(F.max("line_no"), F.count("*")).first()
    if last is None:
        return
    # A load is named after the line before it, so that a repeated one takes the same place.
    name = f"after={'start' if loaded is None else loaded}"
    rows = parse_user_behavior(new, form="valid").withColumn("day", utc_day("ts"))
    keys = ["day", "item_id", "user_id"]
    # Few rows are equal in all keys, so they are dealt out before they are grouped.
    rows.repartition(default_buckets(spark, count), *keys).groupBy(*keys).agg(
        *[F.count_if(F.col("behavior") == b).alias(n) for n, b in COUNTED.items()]
    ).write.mode("overwrite").parquet(f"{target}/parts/{name}")
    parse_user_behavior(new, form="rejected", keep=["line_no", "line"]).write.mode("overwrite").parquet(
        f"{target}/rejected/{name}")
    spark.createDataFrame([(name, last)], "part string, last long").write.mode("overwrite").parquet(
        f"{target}/loads/{name}")


def item_days(spark: SparkSession, target: str) -> DataFrame:
    """The summary in ``target``: one row per day and item."""
    listed = [r.part for r in spark.read.parquet(f"{target}/loads").select("part").collect()]  # one row per load
    parts = spark.read.parquet(*[f"{target}/parts/{name}" for name in listed])
    dealt = parts.repartition(default_buckets(spark, parts.count()), "day", "item_id")
    return dealt.groupBy("day", "item_id", "user_id").agg(*[F.sum(n).alias(n) for n in COUNTED]).groupBy(
        "day", "item_id").agg(*[F.sum(n).alias(n) for n in COUNTED], F.count("*").alias("users"))


ITEM_DAYS_SQL = f"""
SELECT ts::DATE AS day, item_id, count(*) FILTER (behavior = 'pv') AS page_views,
       count(*) FILTER (behavior = 'cart') AS cart_adds, count(*) FILTER (behavior = 'fav') AS favourites,
       count(*) FILTER (behavior = 'buy') AS purchases, count(DISTINCT user_id) AS users
FROM ({BEHAVIOR_ROWS_SQL}) GROUP BY 1, 2
"""
