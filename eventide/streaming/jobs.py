"""Streaming jobs over ordered logs: URL counts per sliding minute, exact
hourly visitors, per-sensor min/max, hot-item reports, the split of late
readings, and a traffic board that late requests correct. Each takes a streaming DataFrame of source rows (lines or
readings) and folders for its state and output; see
``eventide.streaming.ordered`` for how batches are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us, format_compact
from eventide.operators.lateness import classify
from eventide.operators.ranking import leaderboard_report, top_n
from eventide.operators.watermarks import counts_in_window, late_flag
from eventide.operators.windows import range_counts, window_range, with_tumbling_window
from eventide.plans.inputs import ACCESS_ROWS_SQL, window_start_sql
from eventide.plans.marketing import without_uninstalls
from eventide.sources.folder_topic import add_to_topic, read_topic
from eventide.sources.parsers import parse_access_log, parse_keyed_times, parse_user_behavior
from eventide.streaming.ordered import OrderedWindowJob, start, tag_watermarks
from eventide.streaming.windows import sliding_counts_stream


def access_rows_stream(lines: DataFrame) -> DataFrame:
    """Valid access-log rows of a stream of ``(line_no, line)``."""
    return parse_access_log(lines, form="valid", keep=["line_no"])


def behavior_rows_stream(lines: DataFrame) -> DataFrame:
    """Valid behaviour rows of a stream of ``(line_no, line)``."""
    return parse_user_behavior(lines, form="valid", keep=["line_no"])


def keyed_rows_stream(lines: DataFrame) -> DataFrame:
    """Valid rows of a stream of socket lines ``(line_id, arrival, line)``."""
    return parse_keyed_times(lines, form="valid", keep=["line_id", "arrival"])


def url_view_counts_job(state_dir: str, output_dir: str, size="1 minute", slide="5 seconds",
                        delay="5 seconds") -> OrderedWindowJob:
    def pairs(tagged):
        return tagged.select(*window_range("ts", size, slide, F.col("watermark")), "url")

    keys = ["window_start", "window_end", "url"]
    return OrderedWindowJob(
        ts="ts", order_cols=["line_no"], delay=delay, pairs=pairs,
        partial=lambda p: range_counts(p, ["url"], size, slide, "view_count"),
        merge=lambda p: p.groupBy(*keys).agg(F.sum("view_count").alias("view_count")),
        finish=lambda c: c.select(*keys, "view_count"),
        state_dir=state_dir, output_dir=output_dir, unique_order=True)


def unique_visitors_job(state_dir: str, output_dir: str, size="1 hour",
                        delay="1 millisecond") -> OrderedWindowJob:
    """Distinct visitors per hour; the open-window state is the set of
    (hour, user) pairs seen so far, so memory follows distinct visitors."""

    def pairs(tagged):
        views = tagged.where(F.col("behavior") == "pv").select("ts", "user_id", "watermark")
        w = with_tumbling_window(views, "ts", size)
        return w.where(counts_in_window(F.col("window_end"))).select("window_end", "user_id")

    return OrderedWindowJob(
        ts="ts", order_cols=["line_no"], delay=delay, pairs=pairs,
        partial=lambda p: p.distinct(), merge=lambda p: p.distinct(),
        finish=lambda c: c.groupBy("window_end").agg(F.count(F.lit(1)).alias("visitor_count")),
        state_dir=state_dir, output_dir=output_dir, unique_order=True)


def sensor_min_max_job(state_dir: str, output_dir: str, size="5 seconds",
                       delay="5 seconds") -> OrderedWindowJob:
    def pairs(tagged):
        rows = tagged.where(F.col("temperature").isNotNull())
        w = with_tumbling_window(rows.select("sensor_id", "ts", "temperature", "watermark"),
                                 "ts", size)
        return w.where(counts_in_window(F.col("window_end")))

    keys = ["sensor_id", "window_end"]
    return OrderedWindowJob(
        ts="ts", order_cols=["arrival", "reading_id"], delay=delay, pairs=pairs,
        partial=lambda p: p.groupBy(*keys).agg(F.min("temperature").alias("min_temp"),
                                               F.max("temperature").alias("max_temp")),
        merge=lambda p: p.groupBy(*keys).agg(F.min("min_temp").alias("min_temp"),
                                             F.max("max_temp").alias("max_temp")),
        finish=lambda c: c.select("sensor_id", "min_temp", "max_temp", "window_end"),
        state_dir=state_dir, output_dir=output_dir)


def last_value_job(state_dir: str, output_dir: str, size="10 seconds", delay="5 seconds") -> OrderedWindowJob:
    """The time that arrived last for each key and window, from rows of socket lines."""

    def pairs(tagged):
        return with_tumbling_window(tagged, "ts", size).where(counts_in_window(F.col("window_end")))

    keys = ["key", "window_end"]
    return OrderedWindowJob(
        ts="ts", order_cols=["arrival", "line_id"], delay=delay, pairs=pairs,
        partial=lambda p: p.groupBy(*keys).agg(F.max(F.struct("arrival", "line_id", "ts")).alias("last")),
        merge=lambda p: p.groupBy(*keys).agg(F.max("last").alias("last")),
        finish=lambda c: c.select(*keys, F.col("last.ts").alias("last_ts")),
        state_dir=state_dir, output_dir=output_dir, unique_order=True)


def hot_items_report_job(state_dir: str, output_dir: str, n: int = 3, size="60 minutes",
                         slide="5 minutes", delay="1 millisecond") -> OrderedWindowJob:
    """Item views per sliding window; a closed window becomes one report."""

    def pairs(tagged):
        return tagged.where(F.col("behavior") == "pv").select(
            *window_range("ts", size, slide, F.col("watermark")), "item_id")

    keys = ["window_end", "item_id"]

    def finish(closed):
        ranked = top_n(closed, ["window_end"], [F.desc("view_count"), F.asc("item_id")], n)
        return leaderboard_report(ranked, "item_id", "view_count", style="items")

    return OrderedWindowJob(
        ts="ts", order_cols=["line_no"], delay=delay, pairs=pairs,
        partial=lambda p: range_counts(p, ["item_id"], size, slide, "view_count").drop("window_start"),
        merge=lambda p: p.groupBy(*keys).agg(F.sum("view_count").alias("view_count")),
        finish=finish, state_dir=state_dir, output_dir=output_dir, unique_order=True)


def hot_items_between_topics(spark: SparkSession, lines: str, reports: str, folder: str):
    """Start the hot-items job from a topic of log lines to a topic of reports. It keeps its
    progress in ``folder`` and can be stopped at any time: started again, it loses and repeats
    no report. Returns the job, for ``ordered.flush`` at the end of the log, and the query."""
    job = hot_items_report_job(f"{folder}/state", f"{folder}/output")
    job.deliver = lambda rows, name: add_to_topic(
        rows, reports, name, F.col("report"), F.unix_micros("window_end"), partitions=1)
    arrived = read_topic(spark, lines, stream=True).select(F.col("ordinal").alias("line_no"), F.col("value").alias("line"))
    return job, start(job, behavior_rows_stream(arrived), f"{folder}/checkpoint")


def marketing_total_stream(events: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Marketing events but for uninstalls in every hour sliding by a second, each window once."""
    counts = sliding_counts_stream(without_uninstalls(events), "ts", "1 hour", "1 second", delay)
    return counts.select(format_compact(F.col("window_start")).alias("window_start"),
                         format_compact(F.col("window_end")).alias("window_end"),
                         F.lit("total").alias("channel"), F.lit("all").alias("behavior"), "event_count")


def tagged_batch(order_cols: list[str], delay, result, state_dir: str, output_dir: str,
                 folders: tuple = ()):
    """``foreachBatch`` function that gives every row its own watermark and writes
    ``result(tagged)`` to ``<output_dir>/batch_id=<id>``, divided into ``folders``. The latest
    time is carried between batches in ``state_dir``; a repeated batch replaces its output."""
    from eventide.streaming.ordered import _latest_commit

    holder = OrderedWindowJob(ts="ts", order_cols=order_cols, delay=delay, pairs=None, partial=None, merge=None,
                              finish=None, state_dir=state_dir, output_dir=output_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit = _latest_commit(spark, holder, batch_id)
        carried = commit["max_ts_us"] if commit else None
        tagged = tag_watermarks(batch, "ts", order_cols, delay, carried)
        result(tagged).write.mode("overwrite").partitionBy(*folders).parquet(f"{output_dir}/batch_id={batch_id}")
        batch_max = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        new_max = max([v for v in (carried, batch_max) if v is not None], default=None)
        spark.createDataFrame([(batch_id, new_max, False)],
                              "batch_id long, max_ts_us long, has_state boolean") \
            .write.mode("overwrite").parquet(f"{state_dir}/commits/batch_id_={batch_id}")

    return run


def late_split_batch(state_dir: str, output_dir: str, delay="1 millisecond"):
    """``foreachBatch`` function for the streaming late-row split: main and
    late rows go to ``<output_dir>/batch_id=<id>/branch=<main|late>``."""

    def split(tagged):
        return tagged.select("reading_id", "sensor_id", "ts", "arrival", "watermark",
                             F.when(late_flag(), "late").otherwise("main").alias("branch"))

    return tagged_batch(["arrival", "reading_id"], delay, split, state_dir, output_dir, ("branch",))


def traffic_parts(tagged: DataFrame) -> DataFrame:
    """What tagged requests add to the traffic board: requests per minute, address and
    whether they were on time, corrected a closed minute, or came too late for that."""
    minutes = classify(with_tumbling_window(tagged, "ts", "1 minute"), "5 seconds")
    return minutes.groupBy("window_start", "window_end", "ip", "lateness_class").agg(
        F.count("*").alias("rows"), F.max("ts").alias("newest"))


def traffic_batch(state_dir: str, output_dir: str, delay="5 seconds"):
    """``foreachBatch`` function that adds each batch's requests to the traffic board."""
    return tagged_batch(["line_no"], delay, traffic_parts, state_dir, output_dir)


def traffic_board(parts: DataFrame, ended: bool = False, delay="5 seconds") -> DataFrame:
    """The board from the parts written so far: one row per minute that has closed, or per
    minute with a request once the log has ``ended``."""
    if not ended:
        newest = parts.agg(F.max(F.unix_micros("newest"))).first()[0] or 0
        open_minutes = parts.where(F.unix_micros("window_end") - 1000 > newest - duration_us(delay)).select("window_start")
        parts = parts.join(open_minutes.distinct(), "window_start", "left_anti")
    kept = F.col("lateness_class") != "dropped"

    def count(which):
        return F.coalesce(F.sum(F.when(which, F.col("rows"))), F.lit(0))

    return parts.groupBy("window_start").agg(
        count(kept).alias("requests"), F.count_distinct(F.when(kept, F.col("ip"))).alias("visitors"),
        count(F.col("lateness_class") == "tolerated").alias("corrections"), count(~kept).alias("lost"))


TRAFFIC_BOARD_SQL = f"""
WITH r AS (SELECT ip, epoch_us(ts) AS t, max(epoch_us(ts)) OVER (
             ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm FROM ({ACCESS_ROWS_SQL})),
c AS (SELECT *, {window_start_sql("t", 60_000_000)} AS ws FROM r),
l AS (SELECT *, coalesce(wm >= ws + 59999000, false) AS late, coalesce(wm >= ws + 64999000, false) AS lost FROM c)
SELECT make_timestamp(ws) AS window_start, count(*) FILTER (NOT lost) AS requests,
       count(DISTINCT ip) FILTER (NOT lost) AS visitors, count(*) FILTER (late AND NOT lost) AS corrections,
       count(*) FILTER (lost) AS lost
FROM l GROUP BY ws
"""
