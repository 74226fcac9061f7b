"""Typed inputs shared by the plans: raw tables parsed with the strict rules
of ``eventide.sources.parsers``, plus the same parsing in DuckDB SQL for the
reference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.parsers import parse_access_log, parse_keyed_times, parse_user_behavior
from eventide.sources.tables import read_table


def behavior_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every behaviour-log line with its parse and ``valid`` flag."""
    return parse_user_behavior(read_table(spark, folder, "behavior_lines"))


def behavior_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid behaviour rows: line_no, user_id, item_id, category_id, behavior, ts."""
    return parse_user_behavior(read_table(spark, folder, "behavior_lines"), form="valid",
                               keep=["line_no"])


def behavior_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected behaviour lines: line_no, line."""
    return parse_user_behavior(read_table(spark, folder, "behavior_lines"), form="rejected",
                               keep=["line_no", "line"])


def page_view_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows whose behaviour is exactly 'pv' (case and spaces matter)."""
    return behavior_rows(spark, folder).where(F.col("behavior") == "pv")


def access_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_access_log(read_table(spark, folder, "access_log_lines"))


def access_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid access-log rows: line_no, ip, user_id, ts (UTC), method, url."""
    return parse_access_log(read_table(spark, folder, "access_log_lines"), form="valid",
                            keep=["line_no"])


def access_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected access-log lines: line_no, line."""
    return parse_access_log(read_table(spark, folder, "access_log_lines"), form="rejected",
                            keep=["line_no", "line"])


def keyed_time_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ``key epoch_seconds`` lines: line_id, arrival, key, ts."""
    return parse_keyed_times(read_table(spark, folder, "keyed_time_lines"), form="valid",
                             keep=["line_id", "arrival"])


# DuckDB forms of the same parsing rules, used by the reference SQL.
INTEGER_RE = "'[+-]?[0-9]+'"

BEHAVIOR_ROWS_SQL = f"""
SELECT line_no, TRY_CAST(s[1] AS BIGINT) AS user_id, TRY_CAST(s[2] AS BIGINT) AS item_id,
       TRY_CAST(s[3] AS INTEGER) AS category_id, s[4] AS behavior,
       make_timestamp(TRY_CAST(s[5] AS BIGINT) * 1000000) AS ts
FROM (SELECT line_no, string_split(line, ',') AS s FROM behavior_lines)
WHERE len(s) >= 5
  AND regexp_full_match(s[1], {INTEGER_RE}) AND TRY_CAST(s[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(s[2], {INTEGER_RE}) AND TRY_CAST(s[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(s[3], {INTEGER_RE}) AND TRY_CAST(s[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(s[5], {INTEGER_RE}) AND TRY_CAST(s[5] AS BIGINT) IS NOT NULL
"""

ACCESS_ROWS_SQL = """
SELECT line_no, s[1] AS ip, s[3] AS user_id,
       make_timestamp(epoch_us(strptime(s[4], '%d/%m/%Y:%H:%M:%S'))
         - (CASE WHEN s[5][1] = '-' THEN -1 ELSE 1 END)
           * (CAST(s[5][2:3] AS BIGINT) * 3600 + CAST(s[5][4:5] AS BIGINT) * 60) * 1000000) AS ts,
       s[6] AS method, s[7] AS url
FROM (SELECT line_no, string_split(line, ' ') AS s FROM access_log_lines)
WHERE len(s) >= 7
  AND regexp_full_match(s[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(s[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
  AND regexp_full_match(s[5], '[+-][0-9]{4}')
"""

KEYED_ROWS_SQL = f"""
SELECT line_id, arrival AT TIME ZONE 'UTC' AS arrival, s[1] AS key,
       make_timestamp(TRY_CAST(s[2] AS BIGINT) * 1000000) AS ts
FROM (SELECT line_id, arrival, string_split(line, ' ') AS s FROM keyed_time_lines)
WHERE len(s) >= 2 AND length(s[1]) > 0
  AND regexp_full_match(s[2], {INTEGER_RE}) AND TRY_CAST(s[2] AS BIGINT) IS NOT NULL
"""


def window_start_sql(t: str, size_us: int) -> str:
    """DuckDB: start (epoch µs) of the tumbling window holding epoch-µs ``t``."""
    return f"({t} - ((({t}) % {size_us}) + {size_us}) % {size_us})"
