"""Connected groups in a graph given as pairs, in rounds of joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_dir


def _towards_least(pairs: DataFrame, everyone: bool) -> DataFrame:
    """Tie the neighbours of every node to the least of them and the node itself: the
    neighbours above the node, or, without ``everyone``, those below it and the node."""
    if everyone:
        pairs = pairs.union(pairs.select("low", "high"))
    # ``high`` is the node here, ``low`` its neighbour. A hot node has one row in ``least``.
    least = pairs.groupBy("high").agg(F.min("low").alias("m")).select("high", F.least("high", "m").alias("m"))
    tied = pairs.join(least, "high")
    if everyone:
        return tied.where("low > high").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return tied.select(F.col("low").alias("high"), F.col("m").alias("low")).union(
        least.select("high", F.col("m").alias("low")))


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node that some row of ``pairs`` (two columns of one type)
    ties to another; ``component`` is the least node that can be reached from it.

    Every round ties nodes to lesser ones, first all neighbours above a node, then those
    below it, until each hangs on the least of its component; the number of rounds grows
    with the logarithm of a component's size. Only sums over the pairs reach the driver,
    and each round is written to the checkpoint folder, so a lost executor repeats one
    round at most. Rows with a null and pairs of equal nodes say nothing.
    """
    spark = pairs.sparkSession
    base = f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}"
    a, b = (F.col(f"`{c}`") for c in pairs.columns)
    pairs = pairs.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    seen, turn = None, 0
    while True:
        pairs.write.parquet(f"{base}/{turn}")
        pairs = spark.read.parquet(f"{base}/{turn}")
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen, turn = now, turn + 1
        pairs = _towards_least(pairs, True).where("low < high").distinct()
        pairs = _towards_least(pairs, False).where("low < high").distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct())
