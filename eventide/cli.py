"""Command-line entry points: ``python -m eventide.cli <job> <input> <output>``.

``input`` is a folder of event tables (``<name>.parquet``), or of text files for
``clickstream_sessions``; ``output`` is a
folder that receives the job's outputs, one sub-folder per output where a job
has side outputs. ``import_log`` turns text files into a table of numbered lines,
such as ``behavior_lines.parquet``. The jobs that deliver to another system take
``module:function`` instead of an output, which makes the system's client.
``python -m eventide.cli list`` prints the jobs.
"""

from __future__ import annotations

import sys
from importlib import import_module

from eventide.plans import ads, clickstream, deliver, keyed, logins, payments, sensors, text, visits, web
from eventide.session import build_session
from eventide.sinks.branches import write_branches, write_outputs
from eventide.sources.lines import number_lines


def _single(plan):
    def run(spark, source, target):
        plan(spark, source).write.mode("overwrite").parquet(target)
    return run


def _with_quarantine(name, plan, rejects):
    def run(spark, source, target):
        write_outputs({name: plan(spark, source), "quarantine": rejects(spark, source)}, target)
    return run


def _to_client(job):
    def run(spark, source, client):
        module, name = client.split(":")
        job(spark, source, getattr(import_module(module), name))
    return run


JOBS = {
    "import_log": lambda spark, s, t: number_lines(spark, s).write.mode("overwrite").parquet(t),
    "ingest_user_behavior": _with_quarantine("rows", clickstream.ingest_user_behavior,
                                             clickstream.behavior_line_quarantine),
    "ingest_access_log": _with_quarantine("rows", web.ingest_access_log, web.access_log_quarantine),
    "hot_items_job": _with_quarantine("reports", clickstream.hot_items_job, clickstream.behavior_line_quarantine),
    "hot_urls_job": _with_quarantine("reports", web.hot_urls_job, web.access_log_quarantine),
    "replay_behavior_log": _to_client(deliver.replay_behavior_log),
    "publish_visitor_counts": _to_client(deliver.publish_visitor_counts),
    "index_word_lines": _to_client(deliver.index_word_lines),
    "clickstream_sessions": visits.write_sessions,
    "unique_visitors_hourly": _single(clickstream.unique_visitors_hourly),
    "ad_statistics": lambda spark, s, t: ads.ad_statistics_job(spark, s, t),
    "freezing_monitor": lambda spark, s, t: sensors.freezing_monitor_job(spark, s, t),
    "late_row_split": lambda spark, s, t: sensors.late_row_split_job(spark, s, t),
    "tx_reconciliation": lambda spark, s, t: write_branches(
        payments.tx_reconciliation_job(spark, s), "status", t),
    "login_fail_pairs": _single(logins.login_fail_pairs),
    "window_last_value_drop_late": _single(keyed.window_last_value_drop_late),
    "word_count_windows": _single(text.word_count_windows),
}


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if not args or args[0] in ("list", "-h", "--help"):
        print("\n".join(sorted(JOBS)))
        return 0
    if len(args) != 3 or args[0] not in JOBS:
        print("usage: python -m eventide.cli <job> <input folder> <output folder>", file=sys.stderr)
        return 2
    spark = build_session()
    JOBS[args[0]](spark, args[1], args[2])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
