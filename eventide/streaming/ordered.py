"""Windowed aggregation over an ordered stream with per-row watermarks.

Spark's own watermark advances once per micro-batch, so rows that a
row-by-row job would judge late can still be counted. These jobs need the
per-row rule: a row's watermark is the largest event time among earlier
rows minus a delay, and a row counts in a window only while that watermark
is below the window's last instant. The stream must deliver rows in order
across micro-batches (each micro-batch after the previous one); inside a
micro-batch the order column decides.

Each micro-batch (``foreachBatch``) is processed with batch operators:

1. the running maximum carried from earlier batches plus a distributed
   "maximum of earlier rows" inside the batch give every row its watermark;
2. counted (row, window) pairs are reduced to partial aggregates and merged
   with the open windows kept from the previous batch;
3. windows whose last instant the watermark has reached can no longer
   change: they are finalised and appended to the output, the rest is kept
   as state.

State, output and a commit marker are written per batch id under the job's
folders, so re-running a batch after a failure rewrites the same files, and
a restart resumes from the last committed batch. ``flush`` closes the
windows still open once the input has ended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us
from eventide.operators.watermarks import max_before
from eventide.sources.tables import read_if_written


@dataclass
class OrderedWindowJob:
    """Configuration of one ordered-stream windowed job.

    ``pairs(tagged)`` turns watermark-tagged rows into counted (row, window)
    pairs, or each row's range of windows; ``partial(pairs)`` reduces them to
    partial aggregates with ``window_end``; ``merge(partials)`` combines partials of equal
    keys; ``finish(closed)`` turns closed windows into output rows. ``deliver(rows, name)``
    hands these on to another system, which takes each name once.
    """

    ts: str
    order_cols: list[str]
    delay: str
    pairs: Callable[[DataFrame], DataFrame]
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    state_dir: str
    output_dir: str
    unique_order: bool = False
    deliver: Callable[[DataFrame, str], None] | None = None


def _latest_commit(spark: SparkSession, job: OrderedWindowJob, before: int | None):
    commits = read_if_written(spark, f"{job.state_dir}/commits")
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    row = commits.orderBy(F.desc("batch_id")).limit(1).collect()
    return row[0] if row else None


def tag_watermarks(batch: DataFrame, ts: str, order_cols: list[str], delay,
                   carried_us: int | None, unique_order: bool = False) -> DataFrame:
    """Rows of one micro-batch with their per-row ``watermark``."""
    t = F.unix_micros(F.col(ts))
    tagged = max_before(batch, t, order_cols, "_prior", unique_order=unique_order)
    prior = F.greatest(F.col("_prior"), F.lit(carried_us).cast("long"))
    return (tagged.withColumn("watermark",
                              F.timestamp_micros(prior - F.lit(duration_us(delay))))
                  .drop("_prior"))


def process_batch(job: OrderedWindowJob, batch: DataFrame, batch_id: int) -> None:
    # Every step below reads the batch, whose rows have to be parsed only once.
    batch = batch.persist()
    spark = batch.sparkSession
    commit = _latest_commit(spark, job, batch_id)
    carried = commit["max_ts_us"] if commit else None
    tagged = tag_watermarks(batch, job.ts, job.order_cols, job.delay, carried, job.unique_order)
    partials = job.partial(job.pairs(tagged))
    if commit is not None and commit["has_state"]:
        previous = spark.read.parquet(f"{job.state_dir}/open/batch_id={commit['batch_id']}")
        partials = previous.unionByName(partials)
    merged = job.merge(partials)
    batch_max = batch.agg(F.max(F.unix_micros(F.col(job.ts)))).first()[0]
    new_max = max(v for v in (carried, batch_max) if v is not None) if (
        carried is not None or batch_max is not None) else None
    if new_max is None:
        closed_cond = F.lit(False)
    else:
        last = F.unix_micros(F.col("window_end")) - F.lit(1000)
        closed_cond = last <= F.lit(new_max - duration_us(job.delay))
    merged = merged.withColumn("_closed", closed_cond).persist()
    merged.where("NOT _closed").drop("_closed").write.mode("overwrite").parquet(
        f"{job.state_dir}/open/batch_id={batch_id}")
    give(spark, job, merged.where("_closed").drop("_closed"), str(batch_id))
    spark.createDataFrame([(batch_id, new_max, True)],
                          "batch_id long, max_ts_us long, has_state boolean") \
        .write.mode("overwrite").parquet(f"{job.state_dir}/commits/batch_id_={batch_id}")
    merged.unpersist()
    batch.unpersist()


def give(spark: SparkSession, job: OrderedWindowJob, closed: DataFrame, name: str) -> None:
    """Write closed windows as the output called ``name``, and hand them on."""
    path = f"{job.output_dir}/batch_id={name}"
    job.finish(closed).write.mode("overwrite").parquet(path)
    if job.deliver is not None:
        job.deliver(spark.read.parquet(path), name)


def start(job: OrderedWindowJob, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: process_batch(job, batch, batch_id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def flush(spark: SparkSession, job: OrderedWindowJob) -> None:
    """End of input: finalise every window still open."""
    commit = _latest_commit(spark, job, None)
    if commit is None or not commit["has_state"]:
        return
    open_windows = spark.read.parquet(f"{job.state_dir}/open/batch_id={commit['batch_id']}")
    give(spark, job, open_windows, "final")


def read_output(spark: SparkSession, job: OrderedWindowJob) -> DataFrame:
    return spark.read.parquet(job.output_dir).drop("batch_id")
