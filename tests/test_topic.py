"""The folder topic under failed and repeated writes, and the hot-items job between two topics."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.plans import clickstream, deliver
from eventide.sources.folder_topic import Topic, add_to_topic, read_topic
from eventide.streaming import jobs, ordered


def records(spark, path):
    return sorted(map(tuple, read_topic(spark, path).select("partition", "offset", "ordinal", "value").collect()))


def numbers(spark, first, last, fail_at=-1):
    """Rows to write; with ``fail_at``, the task that gets there fails after others have written."""
    value = F.when(F.col("id") == fail_at, F.raise_error(F.lit("made to fail"))).otherwise(F.concat(F.lit("é,"), "id"))
    return spark.range(first, last, 1, 4).select("id", value.alias("line"))


def test_writes_that_fail_or_repeat(spark, tmp_path):
    path = str(tmp_path / "topic")
    add = lambda rows, write: add_to_topic(rows, path, write, F.col("line"), F.col("id"), partitions=3)
    add(numbers(spark, 0, 1000), "a")
    with pytest.raises(Exception, match="made to fail"):
        add(numbers(spark, 1000, 1500, fail_at=1400), "b")
    assert len(records(spark, path)) == 1000
    add(numbers(spark, 1000, 1500), "b")
    add(numbers(spark, 1000, 1500), "b")  # a job that starts again
    assert records(spark, path) == sorted((i % 3, i // 3, i, f"é,{i}") for i in range(1500))


def test_a_task_that_fails_leaves_no_file(tmp_path):
    import pyarrow as pa
    topic = Topic(str(tmp_path))

    def batches():
        yield pa.RecordBatch.from_pydict({"value": ["x"], "partition": [0], "ordinal": [1]})
        raise ValueError("made to fail")

    with pytest.raises(ValueError):
        topic.write(batches())
    assert not list((tmp_path / "records").iterdir()) and topic.entries() == []


def test_every_line_once(spark, data_root):
    folder = f"{data_root}/odd"
    got = deliver.behavior_log_in_topic(spark, folder)
    assert sorted(got.collect()) == sorted(clickstream.replay_payload(spark, folder).collect())


def test_hot_items_job_stopped_within_a_batch(spark, tmp_path):
    """The first run stops after a batch's reports have gone out and before the batch counts as done."""
    rng = random.Random(2)
    lines = [(i, f"{rng.randrange(9)},{rng.randrange(12)},1,{rng.choice(['pv', 'pv', 'buy'])},{1_700_000_000 + 20 * i - rng.randrange(900)}")
             for i in range(1200)]
    table = spark.createDataFrame(lines, "line_no long, line string")
    table.write.parquet(str(tmp_path / "behavior_lines.parquet"))
    source, target = str(tmp_path / "lines"), str(tmp_path / "reports")

    def arrive(first, last):
        add_to_topic(table.where(F.col("line_no").between(first, last - 1)), source, str(first), F.col("line"), F.col("line_no"))

    def run():
        job, query = jobs.hot_items_between_topics(spark, source, target, str(tmp_path / "job"))
        query.awaitTermination()
        return job

    arrive(0, 500)
    run()
    arrive(500, 900)
    add = jobs.add_to_topic
    try:
        def add_and_stop(*args, **kw):
            add(*args, **kw)
            raise RuntimeError("made to fail")
        jobs.add_to_topic = add_and_stop
        with pytest.raises(Exception, match="made to fail"):
            run()
    finally:
        jobs.add_to_topic = add
    run()  # repeats the batch that was cut off
    arrive(900, 1200)
    ordered.flush(spark, run())
    got = [(r.ordinal, r.value) for r in read_topic(spark, target).collect()]
    want = clickstream.hot_items_job(spark, str(tmp_path)).select(F.unix_micros("window_end"), "report").collect()
    assert sorted(got) == sorted(map(tuple, want)) != []


def test_tasks_share_the_records_of_a_partition(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        add_to_topic(spark.range(0, 1000, 1, 4), str(tmp_path / "shared"), "all", F.col("id"), -F.col("id"), partitions=1)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    records = read_topic(spark, str(tmp_path / "shared")).orderBy("offset").collect()
    assert [r.value for r in records] == [str(i) for i in reversed(range(1000))]
    assert [r.offset for r in records] == list(range(1000))
    assert len(Topic(str(tmp_path / "shared")).entries()[0]["files"]) > 2
