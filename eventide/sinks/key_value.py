"""Publishing window counts to a key-value hash.

Each window's count is written as an absolute value under the field
``window_end`` in epoch milliseconds (both as decimal text), so re-publishing
overwrites instead of adding. The counts themselves are computed by Spark;
the hash only publishes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventide.session import ship_package
from pyspark.sql import functions as F


def window_count_fields(counts: DataFrame, end_col: str = "window_end",
                        count_col: str = "visitor_count") -> DataFrame:
    """``field`` (window end, epoch ms) and ``value`` (count), both as text."""
    return counts.select(F.unix_millis(F.col(end_col)).cast("string").alias("field"),
                         F.col(count_col).cast("string").alias("value"))


def publish_window_counts(counts: DataFrame, client_factory: Callable, hash_name: str = "count",
                          end_col: str = "window_end", count_col: str = "visitor_count",
                          batch_size: int = 1000) -> None:
    """Pipelined ``hset(hash_name, {field: value, ...})`` from each task."""

    ship_package(counts.sparkSession)

    def write(rows):
        client = client_factory()
        batch = {}
        for row in rows:
            batch[row["field"]] = row["value"]
            if len(batch) >= batch_size:
                client.hset(hash_name, batch)
                batch = {}
        if batch:
            client.hset(hash_name, batch)

    window_count_fields(counts, end_col, count_col).foreachPartition(write)
