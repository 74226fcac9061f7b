"""Orders followed live from creation over payment to the channel's confirmation.

Payments name an order and a transaction, receipts only a transaction. The stream turns both
into steps of orders: they are joined by transaction, so that a receipt confirms every order
that pays with it, whichever comes first. Steps only ever add to what is known of an order, so the
status table is one aggregate over them and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.streaming.process import prepare_state


def order_steps(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """(order_id, step, tx_id, ts) for streams of order events and receipts. Transactions stay
    in the state, as a receipt may come at any time."""
    prepare_state(events.sparkSession)
    paid = (F.col("event_type") == "pay") & (F.col("tx_id") != "")
    steps = events.where(paid | (F.col("event_type") == "create")).select(
        "order_id", F.when(F.col("event_type") == "pay", "paid").otherwise("created").alias("step"),
        F.when(paid, F.col("tx_id")).alias("tx_id"), "ts")
    # Without repeated rows, as each would meet all rows of the other side.
    paying = events.where(paid).select("tx_id", "order_id").dropDuplicates()
    received = receipts.where("tx_id != ''").select("tx_id", "ts").dropDuplicates()
    return steps.unionByName(paying.join(received, "tx_id").select(
        "order_id", F.lit("confirmed").alias("step"), "tx_id", "ts"))


def order_status(steps: DataFrame) -> DataFrame:
    """The status table from the steps written so far: one row per order."""
    first = {step: F.min(F.when(F.col("step") == step, F.col("ts"))) for step in ("created", "paid", "confirmed")}
    table = steps.groupBy("order_id").agg(
        *[t.alias(f"{step}_ts") for step, t in first.items()],
        F.count_distinct(F.when(F.col("step") == "paid", F.col("tx_id"))).alias("transactions"))
    status = F.when(F.col("confirmed_ts").isNotNull(), "confirmed").when(F.col("paid_ts").isNotNull(), "paid").otherwise("created")
    return table.select("order_id", status.alias("status"), "created_ts", "paid_ts", "confirmed_ts", "transactions")


ORDER_STATUS_SQL = """
WITH p AS (SELECT DISTINCT order_id, tx_id, ts FROM order_events WHERE event_type = 'pay' AND tx_id <> ''),
s AS (SELECT order_id, ts AS c, NULL::TIMESTAMPTZ AS p, NULL::TIMESTAMPTZ AS r, NULL AS tx FROM order_events WHERE event_type = 'create'
      UNION ALL SELECT order_id, NULL, ts, NULL, tx_id FROM p
      UNION ALL SELECT order_id, NULL, NULL, x.ts, NULL FROM p JOIN receipt_events x USING (tx_id))
SELECT order_id, CASE WHEN min(r) IS NOT NULL THEN 'confirmed' WHEN min(p) IS NOT NULL THEN 'paid' ELSE 'created' END AS status,
       min(c) AT TIME ZONE 'UTC' AS created_ts, min(p) AT TIME ZONE 'UTC' AS paid_ts,
       min(r) AT TIME ZONE 'UTC' AS confirmed_ts, count(DISTINCT tx) AS transactions
FROM s GROUP BY order_id
"""
