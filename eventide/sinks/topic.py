"""Writing lines to a message topic.

``sink_kafka`` uses Spark's Kafka sink (at-least-once). ``replay_to_topic``
gives exactly-once replay of an ordered log through a client factory: one task
writes all records of a topic partition in ``order_col`` order, each with the
order value as a header; before writing, the task asks the topic for the last
order value it holds and skips everything up to it. A retried task or a restarted job therefore resumes
where the previous attempt stopped, with nothing lost or written twice, and
records in a topic partition follow the order column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package


def sink_kafka(df: DataFrame, servers: str, topic: str, value_col: str = "value",
               checkpoint: str | None = None):
    """Write each row's ``value_col`` as an unkeyed string record.

    Batch frames are written at once; streaming frames start a query that
    needs ``checkpoint``. Requires the Spark Kafka connector.
    """
    payload = df.select(F.col(value_col).cast("string").alias("value"))
    if df.isStreaming:
        return (payload.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", servers).option("topic", topic)
                .option("checkpointLocation", checkpoint).start())
    (payload.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
    return None


def replay_to_topic(df: DataFrame, client_factory: Callable, topic: str, order_col: str,
                    partitions: int, value_col: str = "value", batch_size: int = 500) -> None:
    """Exactly-once, ordered replay of ``df`` into the ``partitions`` of ``topic``.

    The client needs ``last_order(topic, partition) -> int | None``,
    ``send(topic, partition, value, order)`` and ``flush()``. ``order_col`` is a
    whole number without repeats; it alone decides a row's partition, so a restart
    on another cluster or with other files sends each row to the same place.
    """
    part = F.pmod(F.col(order_col), F.lit(partitions)).cast("int")
    placed = (df.select(order_col, value_col, part.alias("_bucket")).repartition(partitions, "_bucket")
              .sortWithinPartitions("_bucket", order_col))

    ship_package(df.sparkSession)

    def write(rows):
        client = client_factory()
        done: dict = {}
        pending = 0
        for row in rows:
            part = int(row["_bucket"])
            if part not in done:
                done[part] = client.last_order(topic, part)
            order = row[order_col]
            if done[part] is not None and order <= done[part]:
                continue
            client.send(topic, part, row[value_col], order)
            pending += 1
            if pending >= batch_size:
                client.flush()
                pending = 0
        client.flush()

    placed.foreachPartition(write)
