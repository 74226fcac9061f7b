"""Click-stream jobs over the behaviour log: item leaderboards, page views,
exact, bitmap and approximate unique visitors, and lateness audits.

The behaviour log is ``behavior_lines(line_no, line)``; lines are parsed with
the strict rules of ``parse_user_behavior`` and only ``behavior == 'pv'``
rows are page views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.hashing import bitmap_offset
from eventide.operators.ranking import leaderboard_report, top_n
from eventide.operators.watermarks import late_flag, watermark_ascending
from eventide.operators.windows import (
    range_counts, sliding_counts, top_counts, window_range, with_tumbling_window,
)
from eventide.plans.inputs import (
    BEHAVIOR_ROWS_SQL, behavior_rejects, behavior_rows, page_view_rows, window_start_sql,
)
from eventide.session import default_buckets
from eventide.sources.tables import read_table

ITEM_WINDOW, ITEM_SLIDE = "60 minutes", "5 minutes"


# -- ingest ------------------------------------------------------------------

def ingest_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Valid behaviour lines as typed rows."""
    return behavior_rows(spark, folder)


def behavior_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the behaviour parser rejects, with their position."""
    return behavior_rejects(spark, folder)


INGEST_USER_BEHAVIOR_SQL = f"SELECT * FROM ({BEHAVIOR_ROWS_SQL})"

BEHAVIOR_LINE_QUARANTINE_SQL = f"""
SELECT line_no, line FROM behavior_lines
WHERE line_no NOT IN (SELECT line_no FROM ({BEHAVIOR_ROWS_SQL}))
"""


# -- item leaderboards -------------------------------------------------------

def item_view_counts(spark: SparkSession, folder: str, size=ITEM_WINDOW,
                     slide=ITEM_SLIDE) -> DataFrame:
    """Page views per item in every sliding window."""
    views = page_view_rows(spark, folder)
    return sliding_counts(views, "ts", ["item_id"], size, slide, "view_count")


def hot_items(spark: SparkSession, folder: str, n: int = 3, size=ITEM_WINDOW,
              slide=ITEM_SLIDE) -> DataFrame:
    """Top ``n`` items by page views in every sliding window, ties by smaller id."""
    buckets = default_buckets(spark, read_table(spark, folder, "behavior_lines").count())
    views = page_view_rows(spark, folder).select(*window_range("ts", size, slide), "item_id")
    ranked = top_counts(views, [], "item_id", size, slide, n, "view_count", parts=buckets, buckets=buckets)
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hot_items_per_category(spark: SparkSession, folder: str, n: int = 3, size=ITEM_WINDOW,
                           slide=ITEM_SLIDE) -> DataFrame:
    """Top ``n`` items within each category in every sliding window."""
    buckets = default_buckets(spark, read_table(spark, folder, "behavior_lines").count())
    views = page_view_rows(spark, folder).select(*window_range("ts", size, slide), "category_id", "item_id")
    ranked = top_counts(views, ["category_id"], "item_id", size, slide, n, "view_count", buckets=buckets)
    return ranked.select("window_end", "category_id", "rank", "item_id", "view_count")


def counted_item_views(spark: SparkSession, folder: str, size=ITEM_WINDOW,
                       slide=ITEM_SLIDE) -> DataFrame:
    """Page views per item and window as a live job counts them: the watermark
    comes from all valid rows in line order (ascending, minus 1 ms) and a row
    is left out of the windows it reaches after their last instant."""
    rows = behavior_rows(spark, folder)
    marked = watermark_ascending(rows, "ts", ["line_no"], unique_order=True,
                                 bounds_from=read_table(spark, folder, "behavior_lines"))
    views = marked.where(F.col("behavior") == "pv").select(
        *window_range("ts", size, slide, F.col("watermark")), "item_id")
    return range_counts(views, ["item_id"], size, slide, "view_count").drop("window_start")


def hot_items_job(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """One text leaderboard per window, late rows dropped by the watermark."""
    counts = counted_item_views(spark, folder)
    ranked = top_n(counts, ["window_end"], [F.desc("view_count"), F.asc("item_id")], n)
    return leaderboard_report(ranked, "item_id", "view_count", style="items")


_PV_SQL = f"SELECT * FROM ({BEHAVIOR_ROWS_SQL}) WHERE behavior = 'pv'"


def _sliding_sql(size_us: int, slide_us: int, keys: str) -> str:
    n = size_us // slide_us
    start = window_start_sql("epoch_us(ts)", slide_us)
    return f"""
SELECT {keys}, {start} - k * {slide_us} AS ws
FROM ({_PV_SQL}) p, range(0, {n}) r(k)
"""


ITEM_VIEW_COUNTS_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       item_id, count(*) AS view_count
FROM ({_sliding_sql(3_600_000_000, 300_000_000, "item_id")}) GROUP BY ws, item_id
"""

HOT_ITEMS_SQL = f"""
SELECT window_end, rank, item_id, view_count FROM (
  SELECT window_end, item_id, view_count,
         row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
  FROM ({ITEM_VIEW_COUNTS_SQL})) WHERE rank <= 3
"""

HOT_ITEMS_PER_CATEGORY_SQL = f"""
SELECT window_end, category_id, rank, item_id, view_count FROM (
  SELECT make_timestamp(ws + 3600000000) AS window_end, category_id, item_id,
         count(*) AS view_count,
         row_number() OVER (PARTITION BY ws, category_id ORDER BY count(*) DESC, item_id) AS rank
  FROM ({_sliding_sql(3_600_000_000, 300_000_000, "category_id, item_id")})
  GROUP BY ws, category_id, item_id) WHERE rank <= 3
"""


# -- page views and visitors -------------------------------------------------

def page_views_hourly(spark: SparkSession, folder: str, size="1 hour") -> DataFrame:
    """Page views per tumbling hour."""
    views = with_tumbling_window(page_view_rows(spark, folder), "ts", size)
    return (views.groupBy("window_start", "window_end")
                 .agg(F.count(F.lit(1)).alias("page_views")))


def unique_visitors_hourly(spark: SparkSession, folder: str, size="1 hour") -> DataFrame:
    """Exact distinct users with a page view per tumbling hour."""
    views = with_tumbling_window(page_view_rows(spark, folder), "ts", size)
    return views.groupBy("window_end").agg(F.countDistinct("user_id").alias("visitor_count"))


def unique_visitors_approx(spark: SparkSession, folder: str, size="1 hour",
                           rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per tumbling hour (HyperLogLog++, relative
    standard deviation ``rsd``): one fixed-size sketch per hour, merged across
    tasks, so memory does not grow with the number of users."""
    views = with_tumbling_window(page_view_rows(spark, folder), "ts", size)
    return views.groupBy("window_end").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("visitor_estimate"))


def _user_offsets(views: DataFrame, bits: int) -> DataFrame:
    """Distinct (window, user) pairs first, then each pair's bitmap offset:
    the hash runs once per user and window, not once per page view."""
    pairs = views.select("window_end", "user_id").distinct()
    return pairs.withColumn("offset", bitmap_offset(F.col("user_id").cast("string"), bits))


def unique_visitors_bitmap(spark: SparkSession, folder: str, size="5 seconds",
                           bits: int = 29) -> DataFrame:
    """Visitors per tumbling window counted as distinct bitmap offsets.

    Two users can share an offset, so this never exceeds the exact count.
    ``eventide.sinks.key_value.publish_window_counts`` publishes the result to
    a key-value hash.
    """
    views = with_tumbling_window(page_view_rows(spark, folder), "ts", size)
    offsets = _user_offsets(views, bits)
    return offsets.groupBy("window_end").agg(F.countDistinct("offset").alias("visitor_count"))


def running_unique_visitors_bitmap(spark: SparkSession, folder: str, size="5 seconds",
                                   bits: int = 29) -> DataFrame:
    """The bitmap count of each window as it stood after every page view.

    A row sets a new bit when it is the first of its (window, offset) in line
    order; the running count is the running sum of those first sightings.
    Both window functions share one hash partitioning by window.
    """
    views = with_tumbling_window(page_view_rows(spark, folder), "ts", size)
    marked = (views.select("line_no", "window_end", "user_id")
              .withColumn("offset", bitmap_offset(F.col("user_id").cast("string"), bits))
              .repartition("window_end"))
    first = Window.partitionBy("window_end", "offset").orderBy("line_no")
    running = (Window.partitionBy("window_end").orderBy("line_no")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    flagged = marked.withColumn(
        "_new", (F.row_number().over(first) == 1).cast("long"))
    return flagged.select("line_no", "window_end",
                          F.sum("_new").over(running).alias("visitor_count"))


def uv_bitmap_undercount_audit(spark: SparkSession, folder: str, size="1 hour",
                               bits: int = 29) -> DataFrame:
    """Exact hourly visitors next to the bitmap count and the difference."""
    views = with_tumbling_window(page_view_rows(spark, folder), "ts", size)
    offsets = _user_offsets(views, bits)
    counts = offsets.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("exact_visitors"),
        F.countDistinct("offset").alias("bitmap_visitors"))
    return counts.withColumn("undercount", F.col("exact_visitors") - F.col("bitmap_visitors"))


def _hour_sql(size_us: int) -> str:
    return window_start_sql("epoch_us(ts)", size_us)


PAGE_VIEWS_HOURLY_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       count(*) AS page_views
FROM (SELECT {_hour_sql(3_600_000_000)} AS ws FROM ({_PV_SQL})) GROUP BY ws
"""

UNIQUE_VISITORS_HOURLY_SQL = f"""
SELECT make_timestamp(ws + 3600000000) AS window_end, count(DISTINCT user_id) AS visitor_count
FROM (SELECT {_hour_sql(3_600_000_000)} AS ws, user_id FROM ({_PV_SQL})) GROUP BY ws
"""

# The 61-multiplier hash in DuckDB: a recursive fold over the digits,
# reduced modulo 2**29 at each step.
_OFFSETS_SQL = """
WITH RECURSIVE users AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS u FROM ({pv})),
h(u, i, v) AS (
  SELECT u, 0, CAST(0 AS BIGINT) FROM users
  UNION ALL
  SELECT u, i + 1, (v * 61 + ascii(substr(u, i + 1, 1))) % 536870912 FROM h WHERE i < length(u)
)
SELECT u, v AS bit FROM h WHERE i = length(u)
"""


def _bitmap_counts_sql(size_us: int) -> str:
    return f"""
WITH offs AS ({_OFFSETS_SQL.format(pv=_PV_SQL)}),
w AS (SELECT {window_start_sql("epoch_us(ts)", size_us)} AS ws, CAST(user_id AS VARCHAR) AS u
      FROM ({_PV_SQL}))
SELECT make_timestamp(ws + {size_us}) AS window_end, count(DISTINCT w.u) AS exact_visitors,
       count(DISTINCT offs.bit) AS bitmap_visitors
FROM w JOIN offs USING (u) GROUP BY ws
"""


UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT window_end, bitmap_visitors AS visitor_count FROM ({_bitmap_counts_sql(5_000_000)})
"""

UV_BITMAP_UNDERCOUNT_AUDIT_SQL = f"""
SELECT window_end, exact_visitors, bitmap_visitors, exact_visitors - bitmap_visitors AS undercount
FROM ({_bitmap_counts_sql(3_600_000_000)})
"""

RUNNING_UNIQUE_VISITORS_BITMAP_SQL = f"""
WITH offs AS ({_OFFSETS_SQL.format(pv=_PV_SQL)}),
w AS (SELECT line_no, {window_start_sql("epoch_us(ts)", 5_000_000)} AS ws,
             CAST(user_id AS VARCHAR) AS u FROM ({_PV_SQL})),
f AS (SELECT line_no, ws, CASE WHEN row_number() OVER (PARTITION BY ws, bit ORDER BY line_no) = 1
                          THEN 1 ELSE 0 END AS new_bit
      FROM w JOIN offs USING (u))
SELECT line_no, make_timestamp(ws + 5000000) AS window_end,
       sum(new_bit) OVER (PARTITION BY ws ORDER BY line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visitor_count
FROM f
"""


# -- lateness ----------------------------------------------------------------

def ascending_watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid row with the ascending watermark it sees and a late flag."""
    rows = behavior_rows(spark, folder).select("line_no", "ts")
    marked = watermark_ascending(rows, "ts", ["line_no"], unique_order=True,
                                 bounds_from=read_table(spark, folder, "behavior_lines"))
    return marked.select("line_no", "ts", "watermark", late_flag().alias("late"))


ASCENDING_WATERMARK_AUDIT_SQL = f"""
SELECT line_no, ts, watermark, coalesce(ts < watermark, false) AS late FROM (
  SELECT line_no, ts, make_timestamp(max(epoch_us(ts)) OVER (ORDER BY line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000) AS watermark
  FROM ({BEHAVIOR_ROWS_SQL}))
"""

HOT_ITEMS_JOB_COUNTS_SQL = f"""
WITH r AS (SELECT line_no, ts, behavior, item_id,
                  max(epoch_us(ts)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) - 1000 AS wm
           FROM ({BEHAVIOR_ROWS_SQL})),
w AS (SELECT item_id, wm, {window_start_sql("epoch_us(ts)", 300_000_000)} - k * 300000000 AS ws
      FROM r, range(0, 12) t(k) WHERE behavior = 'pv')
SELECT make_timestamp(ws + 3600000000) AS window_end, item_id, count(*) AS view_count
FROM w WHERE wm IS NULL OR wm < ws + 3600000000 - 1000 GROUP BY ws, item_id
"""


def replay_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Records a topic receives when the behaviour log is replayed into it:
    one unkeyed record per line, the line's exact text as the value."""
    return read_table(spark, folder, "behavior_lines").select(F.col("line").alias("value"))


REPLAY_PAYLOAD_SQL = "SELECT line AS value FROM behavior_lines"

HOT_ITEMS_JOB_SQL = f"""
SELECT window_end,
       repeat('=', 24) || chr(10) || '时间:' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0'
       || chr(10) || string_agg('No' || rank || ': 商品ID=' || item_id || ' 浏览量=' || view_count
                                || chr(10), '' ORDER BY rank)
       || repeat('=', 24) || chr(10) AS report
FROM (SELECT window_end, item_id, view_count,
             row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
      FROM ({HOT_ITEMS_JOB_COUNTS_SQL}))
WHERE rank <= 3 GROUP BY window_end
"""


BEHAVIORS = ("pv", "cart", "fav", "buy")


def behavior_funnel_hourly(spark: SparkSession, folder: str, size="1 hour") -> DataFrame:
    """Per tumbling UTC hour: page views, cart adds, favourites and purchases
    (exact behaviour text) and distinct users with any valid row."""
    rows = with_tumbling_window(behavior_rows(spark, folder), "ts", size)
    counts = [F.count(F.when(F.col("behavior") == b, 1)).alias(f"{b}_count") for b in BEHAVIORS]
    return rows.groupBy("window_start", "window_end").agg(
        *counts, F.countDistinct("user_id").alias("users"))


BEHAVIOR_FUNNEL_HOURLY_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_count,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_count,
       count(DISTINCT user_id) AS users
FROM (SELECT {window_start_sql("epoch_us(ts)", 3_600_000_000)} AS ws, behavior, user_id
      FROM ({BEHAVIOR_ROWS_SQL}))
GROUP BY ws
"""
