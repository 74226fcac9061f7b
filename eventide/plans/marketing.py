"""Marketing jobs: events per acquisition channel and behaviour in sliding
windows, an all-channel total over one-hour windows sliding by a second, and
a daily funnel per channel.

Uninstalls are excluded by exact match on 'UNINSTALL'; other spellings and
null behaviours stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import format_compact, utc_day
from eventide.operators.windows import sliding_counts
from eventide.plans.inputs import window_start_sql
from eventide.sources.tables import read_table

UNINSTALL = "UNINSTALL"


def without_uninstalls(events: DataFrame) -> DataFrame:
    return events.where(~F.col("behavior").eqNullSafe(UNINSTALL))


def marketing_by_channel(spark: SparkSession, folder: str, size="10 seconds",
                         slide="5 seconds") -> DataFrame:
    """Events per (channel, behavior) per sliding window, uninstalls excluded."""
    events = without_uninstalls(read_table(spark, folder, "marketing_events"))
    counts = sliding_counts(events, "ts", ["channel", "behavior"], size, slide, "event_count")
    return counts.select(format_compact(F.col("window_start")).alias("window_start"),
                         format_compact(F.col("window_end")).alias("window_end"),
                         "channel", "behavior", "event_count")


def marketing_total(spark: SparkSession, folder: str, size="1 hour",
                    slide="1 second") -> DataFrame:
    """All non-uninstall events per one-hour window sliding by a second.

    Each event lies in 3,600 windows, so the count is taken per one-second
    pane and windows are summed from panes (``pane_sweep_counts``) instead of
    copying every event 3,600 times.
    """
    events = without_uninstalls(read_table(spark, folder, "marketing_events"))
    counts = sliding_counts(events, "ts", [], size, slide, "event_count")
    return counts.select(format_compact(F.col("window_start")).alias("window_start"),
                         format_compact(F.col("window_end")).alias("window_end"),
                         F.lit("total").alias("channel"), F.lit("all").alias("behavior"),
                         "event_count")


def marketing_channel_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Browse, click, purchase and uninstall counts and distinct users per
    (UTC day, channel)."""
    events = read_table(spark, folder, "marketing_events")

    def n(b):
        return F.count(F.when(F.col("behavior") == b, 1))

    return (events.groupBy(utc_day("ts").alias("day"), "channel")
            .agg(n("BROWSE").alias("browse_count"), n("CLICK").alias("click_count"),
                 n("PURCHASE").alias("purchase_count"), n("UNINSTALL").alias("uninstall_count"),
                 F.countDistinct("user_id").alias("users")))


_KEPT_SQL = ("SELECT channel, behavior, ts AT TIME ZONE 'UTC' AS ts FROM marketing_events "
             "WHERE behavior IS DISTINCT FROM 'UNINSTALL'")

STAGES = {"browsed": "BROWSE", "clicked": "CLICK", "purchased": "PURCHASE"}


def install_to_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel of the install, how many users went on to browse, click and buy in this
    order, and the mean hours from install to purchase. Copies of an event change nothing,
    since each stage is a user's earliest event after the stage before.

    Each stage is one minimum per user, combined before the shuffle."""
    events = read_table(spark, folder, "marketing_events").select("user_id", "behavior", "channel", "ts", "event_id")
    here = F.struct("ts", "event_id")
    journeys = events.where("behavior = 'INSTALL'").groupBy("user_id").agg(
        F.min(F.struct("ts", "event_id", "channel")).alias("install")).select(
        "user_id", "install.channel", F.col("install.ts").alias("installed"),
        F.struct("install.ts", "install.event_id").alias("reached"))
    for stage, behavior in STAGES.items():
        later = events.where(F.col("behavior") == behavior).select("user_id", here.alias("at"))
        first = (later.join(journeys.select("user_id", "reached"), "user_id").where("at > reached")
                 .groupBy("user_id").agg(F.min("at").alias(stage)))
        journeys = journeys.join(first, "user_id", "left").withColumn("reached", F.col(stage))
    micros = (F.unix_micros("purchased.ts") - F.unix_micros("installed")).cast("decimal(38,0)")
    return journeys.groupBy("channel").agg(
        F.count("*").alias("installed"), *[F.count(stage).alias(stage) for stage in STAGES],
        (F.sum(micros).cast("double") / F.count("purchased") / 3.6e9).alias("avg_hours"))


INSTALL_TO_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_id, behavior, channel, {'t': ts, 'id': event_id} AS spot FROM marketing_events),
i AS (SELECT DISTINCT ON (user_id) user_id, channel, spot FROM e WHERE behavior = 'INSTALL' ORDER BY user_id, spot),
b AS (SELECT i.user_id, min(e.spot) AS spot FROM i JOIN e ON e.user_id = i.user_id AND behavior = 'BROWSE' AND e.spot > i.spot GROUP BY 1),
c AS (SELECT b.user_id, min(e.spot) AS spot FROM b JOIN e ON e.user_id = b.user_id AND behavior = 'CLICK' AND e.spot > b.spot GROUP BY 1),
p AS (SELECT c.user_id, min(e.spot) AS spot FROM c JOIN e ON e.user_id = c.user_id AND behavior = 'PURCHASE' AND e.spot > c.spot GROUP BY 1)
SELECT channel, count(*) AS installed, count(b.spot) AS browsed,
       count(c.spot) AS clicked, count(p.spot) AS purchased,
       avg((epoch_us(p.spot.t) - epoch_us(i.spot.t)) / 3.6e9) AS avg_hours
FROM i LEFT JOIN b USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN p USING (user_id) GROUP BY 1
"""

MARKETING_BY_CHANNEL_SQL = f"""
SELECT strftime(make_timestamp(ws), '%Y/%m/%d-%H:%M:%S') AS window_start,
       strftime(make_timestamp(ws + 10000000), '%Y/%m/%d-%H:%M:%S') AS window_end,
       channel, behavior, count(*) AS event_count
FROM (SELECT channel, behavior, {window_start_sql("epoch_us(ts)", 5_000_000)} - k * 5000000 AS ws
      FROM ({_KEPT_SQL}), range(0, 2) r(k))
GROUP BY ws, channel, behavior
"""

MARKETING_TOTAL_SQL = f"""
SELECT strftime(make_timestamp(ws), '%Y/%m/%d-%H:%M:%S') AS window_start,
       strftime(make_timestamp(ws + 3600000000), '%Y/%m/%d-%H:%M:%S') AS window_end,
       'total' AS channel, 'all' AS behavior, sum(c) AS event_count
FROM (SELECT sec * 1000000 - k * 1000000 AS ws, c
      FROM (SELECT {window_start_sql("epoch_us(ts)", 1_000_000)} // 1000000 AS sec, count(*) AS c
            FROM ({_KEPT_SQL}) GROUP BY 1), range(0, 3600) r(k))
GROUP BY ws
"""

MARKETING_CHANNEL_DAILY_FUNNEL_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, channel,
       count(*) FILTER (WHERE behavior = 'BROWSE') AS browse_count,
       count(*) FILTER (WHERE behavior = 'CLICK') AS click_count,
       count(*) FILTER (WHERE behavior = 'PURCHASE') AS purchase_count,
       count(*) FILTER (WHERE behavior = 'UNINSTALL') AS uninstall_count,
       count(DISTINCT user_id) AS users
FROM marketing_events GROUP BY 1, 2
"""
