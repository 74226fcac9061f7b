"""Line sources: plain text files, files as a stream, or a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line of the text files under ``path``: column ``value``.

    The batch form splits files across tasks; the stream form picks up new
    files as they land.
    """
    if stream:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path)
    return spark.read.text(path)


def source_kafka(spark: SparkSession, servers: str, topic: str,
                 offsets: str = "latest") -> DataFrame:
    """A topic's record values as strings (column ``value``), as a stream.

    Needs the Spark Kafka connector on the classpath; offsets are tracked in
    the streaming query's checkpoint, so a restart resumes where it stopped.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", offsets)
            .load()
            .select(F.col("value").cast("string").alias("value"),
                    F.col("partition"), F.col("offset")))


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files under ``path`` as ``line_no`` (from 0, in the order of
    file names and of lines in a file) and ``line``.

    Only the number of lines in each piece of a file passes through one task."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("at"))
    pieces = lines.groupBy("file", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.orderBy("file", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.select("file", "piece", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(placed, ["file", "piece"]).select((F.col("before") + F.col("at") - F.col("first")).alias("line_no"), "line")
