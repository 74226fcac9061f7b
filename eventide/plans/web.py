"""Web traffic jobs over the access log: request counts and top URLs per
sliding minute, and how a bounded-delay watermark treats the log.

The log is ``access_log_lines(line_no, line)``; lines are parsed with the
strict rules of ``parse_access_log`` and times are converted to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us
from eventide.operators.ranking import leaderboard_report, top_n
from eventide.operators.watermarks import (
    counts_in_window, keyed_running_before, late_flag, max_before, watermark_bounded,
)
from eventide.operators.windows import sliding_counts, with_sliding_windows
from eventide.plans.inputs import ACCESS_ROWS_SQL, access_rejects, access_rows, window_start_sql
from eventide.sources.tables import read_table

URL_WINDOW, URL_SLIDE, URL_DELAY = "1 minute", "5 seconds", "5 seconds"


def ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid access-log lines as typed request rows with UTC times."""
    return access_rows(spark, folder)


def access_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log lines the parser rejects, with their position."""
    return access_rejects(spark, folder)


def url_view_counts(spark: SparkSession, folder: str, size=URL_WINDOW,
                    slide=URL_SLIDE) -> DataFrame:
    """Requests per URL in every sliding window, all methods."""
    return sliding_counts(access_rows(spark, folder), "ts", ["url"], size, slide, "view_count")


def hot_urls(spark: SparkSession, folder: str, n: int = 5, size=URL_WINDOW,
             slide=URL_SLIDE) -> DataFrame:
    """Top ``n`` URLs per sliding window; ties by the smaller URL in byte order."""
    ranked = top_n(url_view_counts(spark, folder, size, slide), ["window_end"],
                   [F.desc("view_count"), F.asc("url")], n)
    return ranked.select("window_end", "rank", "url", "view_count")


def _bounded_marks(spark: SparkSession, folder: str, delay=URL_DELAY) -> DataFrame:
    rows = access_rows(spark, folder)
    return watermark_bounded(rows, "ts", ["line_no"], delay, unique_order=True,
                             bounds_from=read_table(spark, folder, "access_log_lines"))


def counted_url_views(spark: SparkSession, folder: str, size=URL_WINDOW, slide=URL_SLIDE,
                      delay=URL_DELAY) -> DataFrame:
    """Requests per URL and window as the live job counts them, rows that
    reach a window after its last instant left out."""
    marked = _bounded_marks(spark, folder, delay).select("ts", "url", "watermark")
    windowed = with_sliding_windows(marked, "ts", size, slide)
    counted = windowed.where(counts_in_window(F.col("window_end")))
    return (counted.groupBy("window_start", "window_end", "url")
                   .agg(F.count(F.lit(1)).alias("view_count")))


def hot_urls_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """One text top-``n`` report per sliding minute, late requests dropped."""
    ranked = top_n(counted_url_views(spark, folder), ["window_end"],
                   [F.desc("view_count"), F.asc("url")], n)
    return leaderboard_report(ranked, "url", "view_count", style="urls")


def bounded_watermark_audit(spark: SparkSession, folder: str, delay=URL_DELAY) -> DataFrame:
    """Every valid request with the bounded watermark it sees and a late flag."""
    marked = _bounded_marks(spark, folder, delay)
    return marked.select("line_no", "ts", "watermark", late_flag().alias("late"))


LOSS_DELAYS_SECONDS = (0, 5, 30, 300)


def lateness_loss_by_delay(spark: SparkSession, folder: str,
                           delays=LOSS_DELAYS_SECONDS) -> DataFrame:
    """Rows a live job would drop as late for each watermark delay.

    The running maximum is computed once; each delay is one conditional count
    in the same aggregation.
    """
    rows = access_rows(spark, folder).select("line_no", F.unix_micros("ts").alias("t"))
    prior = max_before(rows, "t", ["line_no"], "prior", unique_order=True,
                       bounds_from=read_table(spark, folder, "access_log_lines"))
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count(F.when(F.col("t") < F.col("prior") - F.lit(d * 1_000_000), 1)).alias(f"late_{d}")
        for d in delays]
    totals = prior.agg(*aggs)
    per_delay = F.explode(F.array(*[
        F.struct(F.lit(d).alias("delay_seconds"), F.col(f"late_{d}").alias("late_rows"))
        for d in delays]))
    return (totals.select("total_rows", per_delay.alias("d"))
                  .select("d.delay_seconds", "total_rows", "d.late_rows"))


def page_navigation_flows(spark: SparkSession, folder: str, pause="30 minutes") -> DataFrame:
    """Moves from page to page within visits. A visit is an address's requests with no more
    than ``pause`` between neighbours; it begins with a move from null and ends with one to
    null. Addresses are cut into stretches of time, so a busy one is spread over many tasks."""
    rows = access_rows(spark, folder).select("ip", "ts", "line_no", "url")
    row = F.struct("ts", "line_no", "url")
    seen = keyed_running_before(rows, "ip", "ts", ["ts", "line_no"], maxima={"before": row}, bucket="1 hour")
    goes_on = F.coalesce(F.unix_micros("ts") - F.unix_micros("before.ts") <= duration_us(pause), F.lit(False))

    def move(start, end):
        return F.struct(start.alias("from_url"), end.alias("to_url"))

    nowhere = F.lit(None).cast("string")
    entry = F.array(move(nowhere, F.col("url")))
    moves = (F.when(goes_on, F.array(move(F.col("before.url"), F.col("url"))))
             .when(F.col("before").isNull(), entry)
             .otherwise(F.concat(entry, F.array(move(F.col("before.url"), nowhere)))))
    last = rows.groupBy("ip").agg(F.max(row).alias("last")).select("ip", F.col("last.url").alias("from_url"), nowhere.alias("to_url"))
    made = seen.select("ip", F.explode(moves).alias("move")).select("ip", "move.*").unionByName(last)
    return (made.groupBy("from_url", "to_url", "ip").agg(F.count("*").alias("moves"))
            .groupBy("from_url", "to_url").agg(F.sum("moves").alias("moves"), F.count("*").alias("visitors")))


PAGE_NAVIGATION_FLOWS_SQL = f"""
WITH r AS (SELECT ip, url, ts, lag(url) OVER w AS u0, lead(url) OVER w AS u1,
                  coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000, true) AS begins,
                  coalesce(epoch_us(lead(ts) OVER w) - epoch_us(ts) > 1800000000, true) AS ends
           FROM ({ACCESS_ROWS_SQL}) WINDOW w AS (PARTITION BY ip ORDER BY ts, line_no)),
m AS (SELECT ip, CASE WHEN NOT begins THEN u0 END AS from_url, url AS to_url FROM r
      UNION ALL SELECT ip, url, NULL FROM r WHERE ends)
SELECT from_url, to_url, count(*) AS moves, count(DISTINCT ip) AS visitors FROM m GROUP BY 1, 2
"""

INGEST_ACCESS_LOG_SQL = f"SELECT * FROM ({ACCESS_ROWS_SQL})"

ACCESS_LOG_QUARANTINE_SQL = f"""
SELECT line_no, line FROM access_log_lines
WHERE line_no NOT IN (SELECT line_no FROM ({ACCESS_ROWS_SQL}))
"""

URL_VIEW_COUNTS_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       url, count(*) AS view_count
FROM (SELECT url, {window_start_sql("epoch_us(ts)", 5_000_000)} - k * 5000000 AS ws
      FROM ({ACCESS_ROWS_SQL}), range(0, 12) r(k))
GROUP BY ws, url
"""

HOT_URLS_SQL = f"""
SELECT window_end, rank, url, view_count FROM (
  SELECT window_end, url, view_count,
         row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, url) AS rank
  FROM ({URL_VIEW_COUNTS_SQL})) WHERE rank <= 5
"""

_BOUNDED_SQL = f"""
SELECT line_no, ts, url, max(epoch_us(ts)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED
       PRECEDING AND 1 PRECEDING) AS prior
FROM ({ACCESS_ROWS_SQL})
"""

BOUNDED_WATERMARK_AUDIT_SQL = f"""
SELECT line_no, ts, make_timestamp(prior - 5000000) AS watermark,
       coalesce(epoch_us(ts) < prior - 5000000, false) AS late
FROM ({_BOUNDED_SQL})
"""

COUNTED_URL_VIEWS_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       url, count(*) AS view_count
FROM (SELECT url, prior - 5000000 AS wm,
             {window_start_sql("epoch_us(ts)", 5_000_000)} - k * 5000000 AS ws
      FROM ({_BOUNDED_SQL}), range(0, 12) r(k))
WHERE wm IS NULL OR wm < ws + 60000000 - 1000
GROUP BY ws, url
"""

HOT_URLS_JOB_SQL = f"""
SELECT window_end,
       repeat('=', 36) || chr(10) || '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0'
       || chr(10) || string_agg('No' || rank || ': URL=' || url || '  流量=' || view_count || chr(10),
                                '' ORDER BY rank)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM (SELECT window_end, url, view_count,
             row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, url) AS rank
      FROM ({COUNTED_URL_VIEWS_SQL}))
WHERE rank <= 5 GROUP BY window_end
"""

LATENESS_LOSS_BY_DELAY_SQL = f"""
SELECT d AS delay_seconds, count(*) AS total_rows,
       count(*) FILTER (WHERE epoch_us(ts) < prior - d * 1000000) AS late_rows
FROM ({_BOUNDED_SQL}), (VALUES (0), (5), (30), (300)) v(d)
GROUP BY d
"""
