"""Payment reconciliation over ``order_events`` (payments: ``event_type`` exactly
'pay' with a non-empty ``tx_id``) and ``receipt_events``: interval matches
within five seconds, unmatched payments and receipts, delays per payment
channel, the one-slot reconciliation job, and the line round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us, floor_to
from eventide.operators.joins import interval_pairs
from eventide.operators.reconcile import reconcile
from eventide.sources.parsers import (
    parse_transaction_lines, render_payment_lines, render_receipt_lines,
)
from eventide.sources.tables import read_table

TOLERANCE = "5 seconds"
STATUSES = ("matched", "unmatched_payment", "unmatched_receipt", "superseded")


def payments(spark: SparkSession, folder: str) -> DataFrame:
    ev = read_table(spark, folder, "order_events")
    return ev.where((F.col("event_type") == "pay") & (F.length("tx_id") > 0))


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receipt_events")


def _pay_side(spark, folder):
    return payments(spark, folder).select(
        "tx_id", F.col("event_id").alias("pay_event_id"), "order_id",
        F.col("ts").alias("pay_ts"))


def _receipt_side(spark, folder):
    return receipts(spark, folder).select(
        "tx_id", "pay_channel", F.col("ts").alias("receipt_ts"))


def tx_matched(spark: SparkSession, folder: str, tolerance=TOLERANCE) -> DataFrame:
    pairs = interval_pairs(_pay_side(spark, folder), _receipt_side(spark, folder), "tx_id",
                           "pay_ts", "receipt_ts", tolerance)
    return pairs.select("tx_id", "pay_event_id", "order_id", "pay_ts", "pay_channel", "receipt_ts")


def tx_unmatched_payments(spark: SparkSession, folder: str, tolerance=TOLERANCE) -> DataFrame:
    left = payments(spark, folder).select("event_id", "order_id", "tx_id", "ts")
    right = _receipt_side(spark, folder).select("tx_id", "receipt_ts")
    return interval_pairs(left, right, "tx_id", "ts", "receipt_ts", tolerance, "left_anti")


def tx_unmatched_receipts(spark: SparkSession, folder: str, tolerance=TOLERANCE) -> DataFrame:
    left = receipts(spark, folder).select("tx_id", "pay_channel", "ts")
    right = _pay_side(spark, folder).select("tx_id", "pay_ts")
    return interval_pairs(left, right, "tx_id", "ts", "pay_ts", tolerance, "left_anti")


def tx_match_delay_by_channel(spark: SparkSession, folder: str, tolerance=TOLERANCE) -> DataFrame:
    pairs = tx_matched(spark, folder, tolerance)
    delay = F.floor((F.unix_micros("receipt_ts") - F.unix_micros("pay_ts")) / 1000).cast("long")
    return (pairs.withColumn("delay_ms", delay).groupBy("pay_channel")
            .agg(F.count(F.lit(1)).alias("pairs"), F.min("delay_ms").alias("min_delay_ms"),
                 F.max("delay_ms").alias("max_delay_ms"),
                 F.avg("delay_ms").alias("avg_delay_ms")))


def tx_reconciliation_job(spark: SparkSession, folder: str, tolerance=TOLERANCE) -> DataFrame:
    """Every report of the one-slot reconciliation, told apart by ``status``."""
    return reconcile(payments(spark, folder), receipts(spark, folder), "tx_id", tolerance)


def tx_reconciliation_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of the reconciliation job per status and UTC hour of the payment, or of
    the receipt where there is no payment."""
    at = F.unix_micros(F.coalesce("pay_ts", "receipt_ts"))
    hour = F.timestamp_micros(floor_to(at, duration_us("1 hour")))
    names = dict(zip(STATUSES, ("matched", "unmatched_payments", "unmatched_receipts", "superseded")))
    return tx_reconciliation_job(spark, folder).groupBy(hour.alias("window_start")).agg(
        *[F.count_if(F.col("status") == status).alias(name) for status, name in names.items()])


def order_payment_timeouts(spark: SparkSession, folder: str, limit="15 minutes") -> DataFrame:
    """Each placed order with its first payment from then on: paid within ``limit``,
    paid late or unpaid."""
    placed = (read_table(spark, folder, "order_events").where("event_type = 'create'")
              .groupBy("order_id").agg(F.min("ts").alias("create_ts")))
    paid = payments(spark, folder).select("order_id", F.col("ts").alias("paid_at")).distinct()
    first = (placed.join(paid.where("paid_at is not null"), "order_id", "left").groupBy("order_id", "create_ts")
             .agg(F.min(F.when(F.col("paid_at") >= F.col("create_ts"), F.col("paid_at"))).alias("pay_ts")))
    took = F.unix_micros("pay_ts") - F.unix_micros("create_ts")
    return first.withColumn("status", F.when(took <= duration_us(limit), "paid").when(
        took.isNotNull(), "paid_late").otherwise("unpaid"))


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Render payment and receipt events as space-separated lines and parse
    them back into one typed table."""
    pay_lines = render_payment_lines(read_table(spark, folder, "order_events"))
    rec_lines = render_receipt_lines(receipts(spark, folder))
    return parse_transaction_lines(pay_lines, "payment").unionByName(
        parse_transaction_lines(rec_lines, "receipt"))


_PAY_SQL = ("SELECT event_id, order_id, tx_id, ts AT TIME ZONE 'UTC' AS ts FROM order_events "
            "WHERE event_type = 'pay' AND length(tx_id) > 0")
_REC_SQL = "SELECT tx_id, pay_channel, ts AT TIME ZONE 'UTC' AS ts FROM receipt_events"

TX_MATCHED_SQL = f"""
SELECT p.tx_id, p.event_id AS pay_event_id, p.order_id, p.ts AS pay_ts, r.pay_channel,
       r.ts AS receipt_ts
FROM ({_PAY_SQL}) p JOIN ({_REC_SQL}) r
  ON p.tx_id = r.tx_id AND abs(epoch_us(r.ts) - epoch_us(p.ts)) <= 5000000
"""

TX_UNMATCHED_PAYMENTS_SQL = f"""
SELECT * FROM ({_PAY_SQL}) p WHERE NOT EXISTS (
  SELECT 1 FROM ({_REC_SQL}) r
  WHERE r.tx_id = p.tx_id AND abs(epoch_us(r.ts) - epoch_us(p.ts)) <= 5000000)
"""

TX_UNMATCHED_RECEIPTS_SQL = f"""
SELECT * FROM ({_REC_SQL}) r WHERE NOT EXISTS (
  SELECT 1 FROM ({_PAY_SQL}) p
  WHERE r.tx_id = p.tx_id AND abs(epoch_us(r.ts) - epoch_us(p.ts)) <= 5000000)
"""

TX_MATCH_DELAY_BY_CHANNEL_SQL = f"""
SELECT pay_channel, count(*) AS pairs, min(d) AS min_delay_ms, max(d) AS max_delay_ms,
       avg(d) AS avg_delay_ms
FROM (SELECT pay_channel, (epoch_us(receipt_ts) - epoch_us(pay_ts)) // 1000 AS d
      FROM ({TX_MATCHED_SQL})) GROUP BY pay_channel
"""

INGEST_TRANSACTIONS_SQL = """
SELECT 'payment' AS kind, order_id, event_type, CASE WHEN tx_id = '' THEN NULL ELSE tx_id END
       AS tx_id, NULL AS pay_channel, make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS ts
FROM order_events
UNION ALL
SELECT 'receipt', NULL, NULL, tx_id, pay_channel,
       make_timestamp((epoch_us(ts) // 1000000) * 1000000) FROM receipt_events
"""

ORDER_PAYMENT_TIMEOUTS_SQL = f"""
WITH c AS (SELECT order_id, min(ts) AT TIME ZONE 'UTC' AS create_ts FROM order_events
           WHERE event_type = 'create' GROUP BY order_id),
f AS (SELECT *, (SELECT min(ts) FROM ({_PAY_SQL}) p WHERE p.order_id = c.order_id AND p.ts >= c.create_ts) AS pay_ts
      FROM c)
SELECT *, CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN pay_ts - create_ts <= INTERVAL 15 MINUTE THEN 'paid'
          ELSE 'paid_late' END AS status FROM f
"""
