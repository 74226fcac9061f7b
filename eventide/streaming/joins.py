"""Payments and receipts matched as two streams, by Spark's own stream-stream join."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions.timecols import duration_us


def match_streams(payments: DataFrame, receipts: DataFrame, within="5 seconds", delay: str = "1 minute") -> DataFrame:
    """Every pair of a payment and a receipt with the same ``tx_id`` at most ``within`` apart,
    each payment without a receipt, and each receipt without a payment: tx_id, pay_event_id,
    pay_ts, receipt_ts, pay_channel, with nulls for the missing side.

    A pair comes at once; a missing side is known when no row that fits can come any more,
    ``delay`` after the latest time seen in both streams. Rows later than that are dropped."""
    apart = F.abs(F.unix_micros("pay_ts") - F.unix_micros("receipt_ts")) <= duration_us(within)
    tolerance = F.expr(f"INTERVAL {duration_us(within) // 1000 / 1000} SECONDS")
    p = payments.select(F.col("tx_id").alias("p_tx"), F.col("event_id").alias("pay_event_id"),
                        F.col("ts").alias("pay_ts")).withWatermark("pay_ts", delay)
    r = receipts.select(F.col("tx_id").alias("r_tx"), F.col("ts").alias("receipt_ts"),
                        "pay_channel").withWatermark("receipt_ts", delay)
    # The two plain bounds tell Spark how long to keep a row.
    near = (F.col("receipt_ts") >= F.col("pay_ts") - tolerance) & (F.col("receipt_ts") <= F.col("pay_ts") + tolerance)
    joined = p.join(r, (F.col("p_tx") == F.col("r_tx")) & near & apart, "full_outer")
    return joined.select(F.coalesce("p_tx", "r_tx").alias("tx_id"), "pay_event_id", "pay_ts", "receipt_ts", "pay_channel")
