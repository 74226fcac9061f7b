"""Text jobs over ``word_lines(line_id, arrival, line)``: word counts per
window of arrival time, and the documents a search index receives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.routing import tokenize
from eventide.operators.windows import with_tumbling_window
from eventide.sources.tables import read_table

INDEX_NAME, DOC_TYPE = "my-index", "my-type"


def word_count_windows(spark: SparkSession, folder: str, size="5 seconds") -> DataFrame:
    """Count of each space-separated word per tumbling window of arrival time."""
    lines = read_table(spark, folder, "word_lines").select("arrival", "line")
    words = tokenize(with_tumbling_window(lines, "arrival", size), "line")
    return words.groupBy("window_end", "word").agg(F.count(F.lit(1)).alias("word_count"))


def json_string(c: Column) -> Column:
    """A string as a JSON string literal: backslash, quote and control
    characters escaped (newline as \\n, tab as \\t, the rest as \\u00xx),
    every other character as is."""
    s = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit('"'), F.lit('\\"'))
    s = F.replace(s, F.lit("\n"), F.lit("\\n"))
    s = F.replace(s, F.lit("\t"), F.lit("\\t"))
    for code in range(32):
        if code not in (9, 10):
            s = F.replace(s, F.lit(chr(code)), F.lit("\\u%04x" % code))
    return F.concat(F.lit('"'), s, F.lit('"'))


def search_documents(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """``doc_id`` (the id in decimal) and ``source`` (``{"data":<text>}``) per line."""
    return lines.select(F.col(id_col).cast("string").alias("doc_id"),
                        F.concat(F.lit('{"data":'), json_string(F.col(text_col)),
                                 F.lit("}")).alias("source"))


def search_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents the index holds after the job; equal ids overwrite, so a
    rerun leaves it unchanged (``eventide.sinks.search_index`` writes them)."""
    return search_documents(read_table(spark, folder, "word_lines"))


WORD_COUNT_WINDOWS_SQL = """
WITH t AS (
  SELECT arrival AT TIME ZONE 'UTC' AS arrival, rtrim(line, ' ') AS s, line FROM word_lines),
tok AS (
  SELECT arrival, unnest(CASE WHEN length(line) > 0 AND length(s) = 0 THEN []::VARCHAR[]
                              ELSE string_split(s, ' ') END) AS word FROM t)
SELECT make_timestamp(epoch_us(arrival) - (epoch_us(arrival) % 5000000) + 5000000) AS window_end,
       word, count(*) AS word_count
FROM tok GROUP BY 1, 2
"""

SEARCH_INDEX_DOCUMENTS_SQL = """
SELECT CAST(line_id AS VARCHAR) AS doc_id,
       '{"data":"' || replace(replace(replace(replace(line, '\\', '\\\\'), '"', '\\"'),
                              chr(10), '\\n'), chr(9), '\\t') || '"}' AS source
FROM word_lines
"""
