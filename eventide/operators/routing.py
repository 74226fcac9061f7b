"""Stateless projections, filters and routing. One implementation serves
tables and streams alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREEZING_THRESHOLD = 32.0
WARM_THRESHOLD = 20.0
LARGE_THRESHOLD = 4.0


def filter_above(df: DataFrame, col: str = "temperature",
                 threshold: float = WARM_THRESHOLD) -> DataFrame:
    """Rows strictly above the threshold; nulls are left out."""
    return df.where(F.col(col) > threshold)


def even_id_part(id_col: str, sep: str = "_") -> Column:
    """True when the second ``sep``-separated part of the id is an even base-10
    integer (parity from the last digit, so any length works)."""
    part = F.get(F.split(F.col(id_col), sep, -1), 1)
    return F.coalesce(part.rlike(r"^[+-]?[0-9]*[02468]\z"), F.lit(False))


def filter_even_ids(df: DataFrame, id_col: str = "sensor_id") -> DataFrame:
    return df.where(even_id_part(id_col))


def shard_filter(df: DataFrame, col: str, n: int = 2) -> DataFrame:
    """Tag each row with shard ``col % n`` (sign of the dividend kept); rows
    whose remainder is negative match no shard and are dropped."""
    shard = (F.col(col) % n).cast("int")
    return df.withColumn("shard", shard).where(F.col("shard") >= 0)


def split_labels(col: str = "temperature", threshold: float = LARGE_THRESHOLD) -> Column:
    """['large'] above the threshold, ['small'] at or below, [] for null."""
    c = F.col(col)
    return (F.when(c > threshold, F.array(F.lit("large")))
             .when(c <= threshold, F.array(F.lit("small")))
             .otherwise(F.array().cast("array<string>")))


def split_select(df: DataFrame, select: str = "large", col: str = "temperature",
                 threshold: float = LARGE_THRESHOLD) -> DataFrame:
    """Label rows and keep those whose labels contain ``select``."""
    labelled = df.withColumn("labels", split_labels(col, threshold))
    return labelled.where(F.array_contains("labels", select))


def freezing_alarms(df: DataFrame, id_col: str = "sensor_id", col: str = "temperature",
                    threshold: float = FREEZING_THRESHOLD) -> DataFrame:
    """The side output of the freezing monitor: one alarm per reading strictly
    below the threshold. The main output is the input, unchanged."""
    return (df.where(F.col(col) < threshold)
              .withColumn("message", F.concat(F.lit("Freezing Alarm for "), F.col(id_col))))


def tokenize(df: DataFrame, col: str, out_col: str = "word") -> DataFrame:
    """One row per space-separated token (see ``functions.text.space_tokens``)."""
    from eventide.functions.text import space_tokens
    return df.withColumn(out_col, F.explode(space_tokens(F.col(col))))
