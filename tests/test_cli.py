"""The command line: from raw log files to reports, and deliveries to a client."""

import os
import sys
import types

import pytest
from pyspark import cloudpickle

from eventide import cli
from eventide.plans import clickstream

# Python workers cannot import this module, so its client is shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Recorder:
    """A client that keeps all it receives in one file for each call."""

    def __init__(self, folder):
        self.folder = folder

    def _keep(self, name, text):
        with open(os.path.join(self.folder, name), "a", encoding="utf-8") as file:
            file.write(f"{text!r}\n")

    def last_order(self, topic, part):
        return None

    def send(self, topic, part, value, order):
        self._keep(f"{topic}-{part}", value)

    def flush(self):
        pass

    def hset(self, name, mapping):
        for field, value in mapping.items():
            self._keep(f"{name}-{field}", value)

    def bulk(self, index, doc_type, docs):
        for doc_id, source in docs:
            self._keep(f"{index}-{doc_id}", source)


def test_reports_from_raw_log_files(spark, data_root, tmp_path):
    lines = clickstream.read_table(spark, os.path.join(data_root, "sf0.001"), "behavior_lines").orderBy("line_no").collect()
    half = len(lines) // 2
    (tmp_path / "logs").mkdir()
    for name, part in (("a.log", lines[:half]), ("b.log", lines[half:])):
        (tmp_path / "logs" / name).write_text("".join(r.line + "\n" for r in part), encoding="utf-8")
    table = tmp_path / "tables" / "behavior_lines.parquet"
    assert cli.main(["import_log", str(tmp_path / "logs"), str(table)]) == 0
    found = spark.read.parquet(str(table)).orderBy("line_no").collect()
    assert [tuple(r) for r in found] == [(i, r.line) for i, r in enumerate(lines)]
    assert cli.main(["hot_items_job", str(tmp_path / "tables"), str(tmp_path / "out")]) == 0
    want = clickstream.hot_items_job(spark, os.path.join(data_root, "sf0.001"))
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "out" / "reports")).collect())) == sorted(map(str, want.collect()))
    rejected = clickstream.behavior_line_quarantine(spark, os.path.join(data_root, "sf0.001"))
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == rejected.count()


@pytest.mark.parametrize("job,table", [("replay_behavior_log", "behavior_lines"), ("index_word_lines", "word_lines"),
                                       ("publish_visitor_counts", None)])
def test_deliveries(spark, data_root, tmp_path, monkeypatch, job, table):
    folder, kept = os.path.join(data_root, "sf0.001"), str(tmp_path)
    module = types.ModuleType("made_up_clients")
    module.recorder = lambda: Recorder(kept)
    monkeypatch.setitem(sys.modules, "made_up_clients", module)
    assert cli.main([job, folder, "made_up_clients:recorder"]) == 0
    sent = sum(len(open(os.path.join(kept, name), encoding="utf-8").readlines()) for name in os.listdir(kept))
    rows = clickstream.read_table(spark, folder, table) if table else clickstream.unique_visitors_bitmap(spark, folder)
    assert sent == rows.count()


def test_unknown_job():
    assert cli.main(["no_such_job", "a", "b"]) == 2
