"""Advertising jobs: a daily click cap per user and ad against click fraud,
blacklist warnings, and clicks per province in sliding windows.

The cap counts clicks per (user_id, ad_id, UTC day) in (ts, click_id) order
and checks the count before raising it, so a cap of 10 passes 11 clicks; the
12th is dropped with a warning and later ones silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us, format_compact, utc_day
from eventide.operators.watermarks import keyed_running_before
from eventide.operators.windows import sliding_counts
from eventide.plans.inputs import BEHAVIOR_ROWS_SQL, behavior_rows, window_start_sql
from eventide.sources.tables import read_table

MAX_CLICKS = 10
AD_WINDOW, AD_SLIDE = "1 minute", "5 seconds"
# Warning text, spaced as the original job prints it.
BLACKLIST_MESSAGE = "Click over10times today"

CLICK_COLUMNS = ["click_id", "user_id", "ad_id", "province", "city", "ts"]


def _numbered_clicks(clicks: DataFrame) -> DataFrame:
    """Number each click within its (user, ad, UTC day) in (ts, click_id) order.

    Filters on this number (``<= cap + 1``, ``== cap + 2``) are planned as a
    ``WindowGroupLimit``: every task forwards at most that many clicks per
    group before the shuffle, so a bot with millions of clicks in one day
    cannot flood a single task.
    """
    day = utc_day("ts")
    w = Window.partitionBy("user_id", "ad_id", "_day").orderBy("ts", "click_id")
    return clicks.withColumn("_day", day).withColumn("_n", F.row_number().over(w))


def capped_clicks(clicks: DataFrame, max_count: int = MAX_CLICKS) -> DataFrame:
    """Clicks that pass the daily cap, all input columns unchanged."""
    return (_numbered_clicks(clicks).where(F.col("_n") <= max_count + 1)
            .select(*clicks.columns))


def blacklist_warnings(clicks: DataFrame, max_count: int = MAX_CLICKS) -> DataFrame:
    """One warning per (user, ad, day) at its first dropped click."""
    return (_numbered_clicks(clicks).where(F.col("_n") == max_count + 2)
            .select("user_id", "ad_id", F.col("_day").alias("day"),
                    F.col("ts").alias("warn_ts"), F.lit(BLACKLIST_MESSAGE).alias("msg")))


def clicks_by_province(clicks: DataFrame, size=AD_WINDOW, slide=AD_SLIDE) -> DataFrame:
    """Clicks per province (exact text, null its own group) per sliding window."""
    counts = sliding_counts(clicks, "ts", ["province"], size, slide, "click_count")
    return counts.select(format_compact(F.col("window_end")).alias("window_end"),
                         "province", "click_count")


def ad_click_cap(spark: SparkSession, folder: str, max_count: int = MAX_CLICKS) -> DataFrame:
    return capped_clicks(read_table(spark, folder, "ad_click_events").select(*CLICK_COLUMNS),
                         max_count)


def ad_blacklist_warnings(spark: SparkSession, folder: str,
                          max_count: int = MAX_CLICKS) -> DataFrame:
    return blacklist_warnings(read_table(spark, folder, "ad_click_events"), max_count)


def ad_clicks_by_province(spark: SparkSession, folder: str,
                          max_count: int = MAX_CLICKS) -> DataFrame:
    """Capped clicks per province per sliding minute; the warnings are the
    side output (``ad_blacklist_warnings``) and ``ad_statistics_job`` writes both."""
    return clicks_by_province(ad_click_cap(spark, folder, max_count))


def ad_clicks_by_province_uncapped(spark: SparkSession, folder: str) -> DataFrame:
    return clicks_by_province(read_table(spark, folder, "ad_click_events"))


def ad_conversion_job(spark: SparkSession, folder: str, within="24 hours") -> DataFrame:
    """Clicks and credited purchases per ad. A purchase is credited to the ad that its
    buyer clicked last, if at most ``within`` before; clicks beyond the daily cap
    do not count."""
    clicks = ad_click_cap(spark, folder).select("user_id", "ts", F.lit(0).alias("bought"), "click_id", "ad_id")
    purchases = behavior_rows(spark, folder).where("behavior = 'buy'").select(
        F.col("user_id").cast("string").alias("user_id"), "ts", F.lit(1).alias("bought"))
    click = F.when(F.col("bought") == 0, F.struct("ts", "click_id", "ad_id"))
    # At equal times clicks sort before purchases.
    seen = keyed_running_before(clicks.unionByName(purchases, allowMissingColumns=True), "user_id", "ts",
                                ["ts", "bought"], maxima={"last_click": click}, bucket="1 hour")
    recent = F.unix_micros("ts") - F.unix_micros("last_click.ts") <= duration_us(within)
    credited = seen.where((F.col("bought") == 0) | recent).select(
        F.when(F.col("bought") == 0, F.col("ad_id")).otherwise(F.col("last_click.ad_id")).alias("ad_id"),
        "bought", "user_id")
    clicked, bought = F.col("bought") == 0, F.col("bought") == 1
    return credited.groupBy("ad_id").agg(
        F.count_if(clicked).alias("clicks"), F.count_distinct(F.when(clicked, F.col("user_id"))).alias("clickers"),
        F.count_if(bought).alias("purchases"), F.count_distinct(F.when(bought, F.col("user_id"))).alias("buyers"))


def ad_statistics_job(spark: SparkSession, folder: str, output: str,
                      max_count: int = MAX_CLICKS) -> None:
    """Write province counts and blacklist warnings as two outputs under ``output``."""
    ad_clicks_by_province(spark, folder, max_count).write.mode("overwrite").parquet(
        f"{output}/province_counts")
    ad_blacklist_warnings(spark, folder, max_count).write.mode("overwrite").parquet(
        f"{output}/blacklist_warnings")


_NUMBERED_SQL = """
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AT TIME ZONE 'UTC' AS DATE)
                          ORDER BY ts, click_id) AS n
FROM ad_click_events
"""

AD_CLICK_CAP_SQL = f"""
SELECT click_id, user_id, ad_id, province, city, ts AT TIME ZONE 'UTC' AS ts
FROM ({_NUMBERED_SQL}) WHERE n <= 11
"""

AD_BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, ad_id, day, ts AT TIME ZONE 'UTC' AS warn_ts, 'Click over10times today' AS msg
FROM ({_NUMBERED_SQL}) WHERE n = 12
"""


def _province_sql(source: str) -> str:
    start = window_start_sql("epoch_us(ts)", 5_000_000)
    return f"""
SELECT strftime(make_timestamp(ws + 60000000), '%Y/%m/%d-%H:%M:%S') AS window_end, province,
       count(*) AS click_count
FROM (SELECT province, {start} - k * 5000000 AS ws FROM ({source}), range(0, 12) r(k))
GROUP BY ws, province
"""


AD_CLICKS_BY_PROVINCE_SQL = _province_sql(AD_CLICK_CAP_SQL)
AD_CLICKS_BY_PROVINCE_UNCAPPED_SQL = _province_sql(
    "SELECT province, ts AT TIME ZONE 'UTC' AS ts FROM ad_click_events")

AD_CONVERSION_SQL = f"""
WITH c AS ({AD_CLICK_CAP_SQL}),
b AS (SELECT row_number() OVER () AS n, user_id::VARCHAR AS user_id, ts FROM ({BEHAVIOR_ROWS_SQL})
      WHERE behavior = 'buy'),
l AS (SELECT n, b.user_id, arg_max(ad_id, (c.ts, click_id)) AS ad_id
      FROM b JOIN c ON b.user_id = c.user_id AND c.ts <= b.ts AND b.ts - c.ts <= INTERVAL 24 HOUR
      GROUP BY n, b.user_id),
p AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM l GROUP BY ad_id)
SELECT c.ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers,
       coalesce(any_value(purchases), 0) AS purchases, coalesce(any_value(buyers), 0) AS buyers
FROM c LEFT JOIN p ON c.ad_id = p.ad_id GROUP BY c.ad_id
"""
