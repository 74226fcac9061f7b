"""Sessions from text files, and the hourly view of the reconciliation job."""

import os
from collections import Counter

from eventide.plans import payments, visits


def test_sessions_from_text_files(spark, tmp_path):
    logs, out = tmp_path / "logs", tmp_path / "out"
    logs.mkdir()
    # A made-up log: views at 0, 30 and 61 minutes, and a line that does not parse.
    (logs / "part-1").write_text("7,1,1,pv,3660\n7,1,1,pv,0\nnot a line\n")
    (logs / "part-2").write_text("7,2,1,buy,1800\n")
    visits.write_sessions(spark, str(logs), str(out))
    found = spark.read.parquet(str(out / "sessions")).orderBy("session_start").collect()
    assert [(r.events, r.page_views, r.purchases, r.items) for r in found] == [(2, 1, 1, 2), (1, 1, 0, 1)]
    assert [r.line for r in spark.read.parquet(str(out / "quarantine")).collect()] == ["not a line"]


def test_hourly_reconciliation_counts_every_report(spark, data_root):
    folder = os.path.join(data_root, "odd")
    want = Counter()
    for r in payments.tx_reconciliation_job(spark, folder).collect():
        hour = (r.pay_ts or r.receipt_ts).replace(minute=0, second=0, microsecond=0)
        want[hour, r.status] += 1
    got = Counter()
    for r in payments.tx_reconciliation_by_hour(spark, folder).collect():
        got.update({(r.window_start, "matched"): r.matched, (r.window_start, "superseded"): r.superseded,
                    (r.window_start, "unmatched_payment"): r.unmatched_payments,
                    (r.window_start, "unmatched_receipt"): r.unmatched_receipts})
    assert +got == want


def test_category_pairs_are_spread_over_tasks(spark, tmp_path):
    # Made-up purchases: ten users who bought from all of forty categories.
    lines = [(u * 100 + c, f"{u},1,{c},buy,{u}") for u in range(10) for c in range(40)]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(str(tmp_path / "behavior_lines.parquet"))
    found = visits.categories_bought_together(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 8
    assert {(r.category_id, r.other_category_id, r.buyers) for r in found.where("rank = 1").collect()} == {
        (c, 0 if c else 1, 10) for c in range(40)}
