"""Jobs that hand results to other systems. Each takes a factory for the client of
the system (see ``eventide.sinks``) and can run again without repeating anything."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.plans import clickstream, text
from eventide.sinks.key_value import publish_window_counts
from eventide.sinks.search_index import index_documents
from eventide.sinks.topic import replay_to_topic
from eventide.session import checkpoint_dir
from eventide.sources.folder_topic import add_to_topic, read_topic
from eventide.sources.tables import read_table


def replay_behavior_log(spark: SparkSession, folder: str, client_factory: Callable,
                        topic: str = "behavior", partitions: int = 8) -> None:
    """Load every line of the behaviour log into a topic."""
    replay_to_topic(read_table(spark, folder, "behavior_lines"), client_factory, topic, "line_no", partitions, "line")


def behavior_log_in_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Load every line of the behaviour log into a new folder topic and give its records."""
    path = f"{checkpoint_dir(spark)}/behavior-topic-{uuid.uuid4().hex}"
    lines = read_table(spark, folder, "behavior_lines")
    add_to_topic(lines, path, "behavior_lines", F.col("line"), F.col("line_no"))
    return read_topic(spark, path).select("value")


def publish_visitor_counts(spark: SparkSession, folder: str, client_factory: Callable) -> None:
    """Publish each window's visitors to a key-value hash."""
    publish_window_counts(clickstream.unique_visitors_bitmap(spark, folder), client_factory)


def index_word_lines(spark: SparkSession, folder: str, client_factory: Callable) -> None:
    """Write each line as a document of the search index."""
    index_documents(text.search_index_documents(spark, folder), client_factory)
