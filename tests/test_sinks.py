"""Writers against in-memory stand-ins for a topic, a search index and a
key-value hash, including a retried task."""

import datetime as dt
import os
import sys

from pyspark import cloudpickle

from eventide.plans import clickstream, text
from eventide.sinks.key_value import publish_window_counts, window_count_fields
from eventide.sinks.search_index import index_documents
from eventide.sinks.topic import replay_to_topic

# The stand-in clients below run inside Python workers, which cannot import
# this test module, so they are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeTopicClient:
    """A topic kept as one file per partition (tasks run in other processes)."""

    def __init__(self, folder, fail_after=None):
        self.folder, self.fail_after, self.buffer, self.sent = folder, fail_after, [], 0

    def _path(self, part):
        return os.path.join(self.folder, f"p{part}.txt")

    def last_order(self, topic, part):
        try:
            with open(self._path(part), encoding="utf-8") as fh:
                lines = fh.read().splitlines()
        except FileNotFoundError:
            return None
        return int(lines[-1].split("\t", 1)[0]) if lines else None

    def send(self, topic, part, value, order):
        self.buffer.append((part, order, value))
        self.sent += 1
        if self.fail_after is not None and self.sent >= self.fail_after:
            self.flush()
            raise RuntimeError("simulated broker failure")

    def flush(self):
        for part, order, value in self.buffer:
            with open(self._path(part), "a", encoding="utf-8") as fh:
                fh.write(f"{order}\t{value!r}\n")
        self.buffer = []


def _read_topic(folder):
    records = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            orders = []
            for line in fh.read().splitlines():
                order, value = line.split("\t", 1)
                orders.append(int(order))
                records.append(eval(value))
            assert orders == sorted(orders)
    return records


def test_replay_survives_a_failed_attempt(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "behavior_lines.parquet")).withColumnRenamed(
        "line", "value")
    topic_dir = str(tmp_path)
    try:
        replay_to_topic(lines, lambda: FakeTopicClient(topic_dir, fail_after=50), "t", "line_no",
                        partitions=4)
    except Exception:
        pass
    # The job starts again with its rows dealt in another way.
    replay_to_topic(lines.repartition(3), lambda: FakeTopicClient(topic_dir), "t", "line_no", partitions=4)
    got = sorted(_read_topic(topic_dir))
    want = sorted(r.value for r in clickstream.replay_payload(spark, folder).collect())
    assert got == want


class FakeIndex:
    def __init__(self, folder):
        self.folder = folder

    def bulk(self, index, doc_type, docs):
        for doc_id, source in docs:
            with open(os.path.join(self.folder, f"{index}.{doc_type}.{doc_id}"), "w",
                      encoding="utf-8") as fh:
                fh.write(source)


def test_index_rerun_overwrites(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    docs = text.search_index_documents(spark, folder)
    for _ in range(2):
        index_documents(docs, lambda: FakeIndex(str(tmp_path)))
    files = os.listdir(tmp_path)
    assert len(files) == docs.count()
    one = docs.orderBy("doc_id").first()
    with open(os.path.join(tmp_path, f"my-index.my-type.{one.doc_id}"), encoding="utf-8") as fh:
        assert fh.read() == one.source


class FakeHash:
    def __init__(self, folder):
        self.folder = folder

    def hset(self, name, mapping):
        for field, value in mapping.items():
            with open(os.path.join(self.folder, f"{name}.{field}"), "w") as fh:
                fh.write(value)


def test_window_counts_published_as_absolute_values(spark, tmp_path):
    rows = [(dt.datetime(2025, 6, 2, 0, 0, 5), 3), (dt.datetime(2025, 6, 2, 0, 0, 10), 1)]
    counts = spark.createDataFrame(rows, "window_end timestamp, visitor_count long")
    for _ in range(2):
        publish_window_counts(counts, lambda: FakeHash(str(tmp_path)))
    stored = {}
    for name in os.listdir(tmp_path):
        with open(os.path.join(tmp_path, name)) as fh:
            stored[name.split(".", 1)[1]] = fh.read()
    assert stored == {"1748822405000": "3", "1748822410000": "1"}
    assert sorted(tuple(r) for r in window_count_fields(counts).collect()) == sorted(stored.items())
