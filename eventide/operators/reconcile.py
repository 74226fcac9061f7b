"""Payment/receipt reconciliation with one pending slot per side.

Per transaction id, events are taken in order (time, payments first, then
event id). An event that finds the other side pending pairs with it
(``matched``); otherwise it takes its own side's slot, displacing an older
pending event (``superseded``); a pending event not paired within
``tolerance`` expires (``unmatched_payment`` / ``unmatched_receipt``).

After any event the slot holds nothing or that very event, so the whole
state machine reduces to adjacent pairs in the key's order: an event is
*consumed* (paired with its predecessor) iff the predecessor is of the other
side, at most ``tolerance`` earlier, and not consumed itself. Along a run of
such links consumption alternates, starting with the second event of the
run. The outcome of every event then follows from its neighbours and its
position in the run, with no per-key loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us
from eventide.operators.watermarks import keyed_running_before


def reconcile(payments: DataFrame, receipts: DataFrame, key: str = "tx_id",
              tolerance="5 seconds", bucket="1 minute") -> DataFrame:
    """All reports: status, tx_id, pay_event_id, pay_ts, receipt_ts, pay_channel.

    ``payments`` needs ``key, event_id, ts``; ``receipts`` needs
    ``key, pay_channel, ts``. Neighbours and positions are running maxima,
    minima and counts over each id's earlier (or later) events per (id,
    time bucket), which spreads a busy id over many tasks (``keyed_running_before``).
    """
    tol = duration_us(tolerance)
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    p = payments.select(F.col(key).alias("k"), F.lit(0).alias("side"),
                        F.col("event_id").cast("long").alias("eid"), null_s.alias("chan"),
                        F.col("ts"))
    r = receipts.select(F.col(key).alias("k"), F.lit(1).alias("side"), null_l.alias("eid"),
                        F.col("pay_channel").alias("chan"), F.col("ts"))
    # Identical copies of an event get a copy index, so that every pass
    # below sees one and the same order.
    ev = (p.unionByName(r).groupBy("k", "side", "eid", "chan", "ts")
          .agg(F.count(F.lit(1)).alias("_copies"))
          .withColumn("ci", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
          .drop("_copies").withColumn("t", F.unix_micros("ts")))
    order = ["ts", "side", "eid", "chan", "ci"]
    row = F.struct(*[F.col(c) for c in order], F.col("t"))
    link = F.coalesce((F.col("prev.side") != F.col("side"))
                      & (F.col("t") - F.col("prev.t") <= tol), F.lit(False))
    ev = keyed_running_before(ev, "k", "ts", order, maxima={"prev": row}, sums={"rn": F.lit(1)},
                        bucket=bucket)
    ev = keyed_running_before(ev, "k", "ts", order, minima={"next": row}, bucket=bucket,
                        descending=True)
    ev = ev.withColumn("link", link)
    ev = keyed_running_before(ev, "k", "ts", order,
                        maxima={"head_before": F.when(~F.col("link"), F.col("rn"))},
                        bucket=bucket)
    head = F.when(~F.col("link"), F.col("rn")).otherwise(F.col("head_before"))
    ev = ev.withColumn("consumed", ((F.col("rn") - head) % 2) == 1)
    return reports(ev, tol)


def reports(ev: DataFrame, tol: int) -> DataFrame:
    """What is reported of events (k, side, eid, chan, ts, t) once it is known whether each was
    ``consumed`` and which events came ``prev`` and ``next``."""
    is_pay = F.col("side") == 0
    matched = ev.where("consumed").select(
        F.lit("matched").alias("status"), F.col("k").alias("tx_id"),
        F.when(is_pay, F.col("eid")).otherwise(F.col("prev.eid")).alias("pay_event_id"),
        F.when(is_pay, F.col("ts")).otherwise(F.col("prev.ts")).alias("pay_ts"),
        F.when(is_pay, F.col("prev.ts")).otherwise(F.col("ts")).alias("receipt_ts"),
        F.when(is_pay, F.col("prev.chan")).otherwise(F.col("chan")).alias("pay_channel"))
    soon = F.coalesce(F.col("next.t") - F.col("t") <= tol, F.lit(False))
    pending = ev.where(~F.col("consumed") & ~(soon & (F.col("next.side") != F.col("side"))))
    status = F.when(soon, F.lit("superseded")).when(is_pay, F.lit("unmatched_payment")) \
              .otherwise(F.lit("unmatched_receipt"))
    left_over = pending.select(
        status.alias("status"), F.col("k").alias("tx_id"),
        F.when(is_pay, F.col("eid")).alias("pay_event_id"),
        F.when(is_pay, F.col("ts")).alias("pay_ts"),
        F.when(~is_pay, F.col("ts")).alias("receipt_ts"),
        F.when(~is_pay, F.col("chan")).alias("pay_channel"))
    return matched.unionByName(left_over)


def settle(events: DataFrame, reached: int | None, tol: int) -> tuple[DataFrame, DataFrame]:
    """The reports on the events up to the time ``reached`` (epoch µs), by which all have come,
    and the events that later ones can still meet. An event that was left pending before comes
    in again as the first of its id. Each id's events are sorted once."""
    ready = F.coalesce(F.col("t") <= F.lit(reached).cast("long"), F.lit(False))
    along = Window.partitionBy("k").orderBy("ts", "side", "eid", "chan")
    row = F.struct("side", "eid", "chan", "ts", "t")
    ev = events.where(ready).select("*", F.lag(row).over(along).alias("prev"), F.lead(row).over(along).alias("next"),
                                    F.row_number().over(along).alias("rn"))
    linked = F.coalesce((F.col("prev.side") != F.col("side")) & (F.col("t") - F.col("prev.t") <= tol), F.lit(False))
    head = F.max(F.when(~linked, F.col("rn"))).over(along.rowsBetween(Window.unboundedPreceding, 0))
    ev = ev.withColumn("consumed", (F.col("rn") - head) % 2 == 1)
    waits = ~F.col("consumed") & F.col("next").isNull() & (F.col("t") + tol > F.lit(reached).cast("long"))
    return reports(ev.where(~waits), tol), events.where(~ready).unionByName(ev.where(waits).select(events.columns))
