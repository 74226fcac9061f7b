"""Visitor behaviour over longer spans of the click log: sessions, day-by-day
retention, and categories bought by the same users.

Each job first reduces the log to one row per user and slot of time, day or
category, so that a very active user is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us, utc_day
from eventide.plans.inputs import BEHAVIOR_ROWS_SQL, behavior_rows, page_view_rows
from eventide.sinks.branches import write_outputs
from eventide.session import default_buckets
from eventide.sources.lines import scan_text_lines
from eventide.sources.parsers import parse_user_behavior
from eventide.sources.tables import read_table

SESSION_PAUSE = "30 minutes"
COUNTED = {"page_views": "pv", "cart_adds": "cart", "favourites": "fav", "purchases": "buy"}


def sessions(rows: DataFrame, pause=SESSION_PAUSE) -> DataFrame:
    """One row per visit: a user's rows with no more than ``pause`` between neighbours.

    Rows in one slot as wide as the pause always belong together, so only the first
    and last time of each slot decide where a visit begins.
    """
    width = duration_us(pause)
    slot = F.floor(F.unix_micros("ts") / F.lit(width))
    items = rows.groupBy("user_id", slot.alias("slot"), "item_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"),
        *[F.count_if(F.col("behavior") == b).alias(name) for name, b in COUNTED.items()])
    slots = items.groupBy("user_id", "slot").agg(F.min("first").alias("start"), F.max("last").alias("end"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    silence = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    starts = slots.withColumn("begins", F.when(F.coalesce(silence > width, F.lit(True)), F.col("start"))).select(
        "user_id", "slot", F.max("begins").over(in_order).alias("session_start"))
    return items.join(starts, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        *[F.sum(name).alias(name) for name in ("events", *COUNTED)],
        F.count_distinct("item_id").alias("items"))


def clickstream_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return sessions(behavior_rows(spark, folder))


def write_sessions(spark: SparkSession, logs: str, target: str) -> None:
    """Read the behaviour log from text files; write ``sessions`` and the ``quarantine``
    of lines that do not parse under ``target``."""
    lines = scan_text_lines(spark, logs).withColumnRenamed("value", "line")
    write_outputs({"sessions": sessions(parse_user_behavior(lines, form="valid")),
                   "quarantine": parse_user_behavior(lines, form="rejected", keep=["line"])}, target)


def visitor_retention_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Of the visitors first seen on a day, how many come back on each later day.
    Page views at epoch 0 have no known day and do not count."""
    views = page_view_rows(spark, folder).where(F.unix_micros("ts") != 0)
    days = views.select("user_id", utc_day("ts").alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = first.groupBy("first_day", F.date_diff("day", "first_day").alias("day_number")).agg(
        F.count("*").alias("visitors"))
    newcomers = F.first("visitors").over(Window.partitionBy("first_day").orderBy("day_number"))
    return counts.withColumn("share", F.col("visitors") / newcomers)


def categories_bought_together(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """The ``top`` other categories bought by most buyers of each category.

    Users with equal baskets are counted once with their number before baskets are
    expanded to pairs. All pairs of a category are counted in one task, and each task has few
    categories: small as the baskets are, their pairs are many."""
    buckets = default_buckets(spark, read_table(spark, folder, "behavior_lines").count())
    bought = behavior_rows(spark, folder).where("behavior = 'buy'")
    baskets = (bought.groupBy("user_id").agg(F.sort_array(F.collect_set("category_id")).alias("basket"))
               .where(F.size("basket") > 1).groupBy("basket").agg(F.count("*").alias("users")))
    pairs = (baskets.select("basket", "users", F.explode("basket").alias("category_id"))
             .repartition(buckets, "category_id")
             .select("category_id", "users", F.explode("basket").alias("other_category_id"))
             .where("category_id != other_category_id")
             .groupBy("category_id", "other_category_id").agg(F.sum("users").alias("buyers")))
    best = Window.partitionBy("category_id").orderBy(F.desc("buyers"), "other_category_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "category_id", "rank", "other_category_id", "buyers")


CLICKSTREAM_SESSIONS_SQL = f"""
WITH r AS (SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts)
                              > 1800000000, true) AS begins FROM ({BEHAVIOR_ROWS_SQL})),
s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM r)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'cart') AS cart_adds,
       count(*) FILTER (behavior = 'fav') AS favourites, count(*) FILTER (behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, n
"""

VISITOR_RETENTION_DAILY_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, ts::DATE AS day FROM ({BEHAVIOR_ROWS_SQL})
           WHERE behavior = 'pv' AND epoch_us(ts) <> 0),
f AS (SELECT user_id, min(day) AS first_day FROM v GROUP BY user_id),
n AS (SELECT first_day, count(*) AS newcomers FROM f GROUP BY first_day)
SELECT first_day, day - first_day AS day_number, count(*) AS visitors, count(*) / any_value(newcomers) AS share
FROM v JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY first_day, day - first_day
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, category_id FROM ({BEHAVIOR_ROWS_SQL}) WHERE behavior = 'buy'),
p AS (SELECT x.category_id, y.category_id AS other_category_id, count(*) AS buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.category_id <> y.category_id GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY buyers DESC, other_category_id) AS rank
FROM p QUALIFY rank <= 3
"""
