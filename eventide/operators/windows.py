"""Window assignment and windowed counts.

Windows are ``[start, end)`` and aligned to the epoch; a sliding window of
``size`` starts every ``slide``. Bounds are computed with floor arithmetic on
epoch microseconds (see ``eventide.functions.timecols``), so any number of
window columns can appear in one plan.

Two strategies for sliding counts:

* **explode**: rows that fall into the same windows are counted together, and only
  the results are spread over the windows (``range_counts``). Right for small
  ``size / slide`` ratios (12 for the click-stream jobs).
* **pane sweep**: count rows per ``slide``-long pane first (the data shrinks
  to at most one row per key and pane), then obtain each window as a range
  frame sum over ``size / slide`` consecutive panes. Windows are computed per
  time bucket of panes, and a pane is copied into the previous bucket only
  when a window starting there still reaches it, so no task holds more than
  one bucket. Right for wide ratios (3,600 for one hour sliding by a second),
  where exploding would multiply every row thousands of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us, epoch_us, floor_to, from_epoch_us
from eventide.operators.ranking import top_n
from eventide.session import default_buckets

# Above this many windows per row the pane sweep is used.
PANE_RATIO_THRESHOLD = 64


def with_tumbling_window(df: DataFrame, ts: str, size, start_col: str = "window_start",
                         end_col: str = "window_end") -> DataFrame:
    """Add the bounds of the one tumbling window that holds ``ts``."""
    size_us = duration_us(size)
    start = floor_to(epoch_us(ts), size_us)
    return (df.withColumn(start_col, from_epoch_us(start))
              .withColumn(end_col, from_epoch_us(start + F.lit(size_us))))


def sliding_window_starts(ts: Column | str, size, slide) -> Column:
    """Array of the start times (epoch µs) of every sliding window holding ``ts``."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us <= 0 or slide_us <= 0:
        raise ValueError("window size and slide must be positive")
    t = epoch_us(ts)
    last = floor_to(t, slide_us)
    n = -(-size_us // slide_us)
    if n <= PANE_RATIO_THRESHOLD:
        starts = F.array(*[last - F.lit(k * slide_us) for k in range(n)])
    else:
        starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                             lambda k: last - k.cast("long") * F.lit(slide_us))
    if size_us % slide_us:
        starts = F.filter(starts, lambda s: s + F.lit(size_us) > t)
    return starts


def with_sliding_windows(df: DataFrame, ts: str, size, slide,
                         start_col: str = "window_start",
                         end_col: str = "window_end") -> DataFrame:
    """One row per (input row, sliding window that holds its ``ts``)."""
    size_us = duration_us(size)
    exploded = df.withColumn("_wstart", F.explode(sliding_window_starts(ts, size, slide)))
    return (exploded.withColumn(start_col, from_epoch_us(F.col("_wstart")))
                    .withColumn(end_col, from_epoch_us(F.col("_wstart") + F.lit(size_us)))
                    .drop("_wstart"))


def sliding_counts(df: DataFrame, ts: str, keys: list[str], size, slide,
                   count_col: str = "count", method: str = "auto") -> DataFrame:
    """Rows per (window, keys) for every sliding window holding at least one row.

    Returns ``window_start, window_end, *keys, count_col``.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    ratio = size_us // slide_us
    if method == "auto":
        method = ("panes" if size_us % slide_us == 0 and ratio > PANE_RATIO_THRESHOLD
                  else "explode")
    if method == "panes":
        return pane_sweep_counts(df, ts, keys, size, slide, count_col)
    return range_counts(df.select(*window_range(ts, size, slide), *keys), keys, size, slide, count_col)


def window_range(ts: Column | str, size, slide, watermark: Column | None = None) -> tuple[Column, Column]:
    """``_first`` and ``_last``: the starts (epoch µs) of the first and last sliding window that
    a row counts in. With its ``watermark``, windows whose last instant that has reached are
    left out; if it has reached them all, ``_first`` is after ``_last``."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    t = epoch_us(ts)
    # A window is over for times from its end on, and for watermarks from its last instant on.
    first = floor_to(t - F.lit(size_us), slide_us) + F.lit(slide_us)
    if watermark is not None:
        reached = F.unix_micros(watermark) + F.lit(1000 - size_us)
        first = F.greatest(first, floor_to(reached, slide_us) + F.lit(slide_us))
    return first.alias("_first"), floor_to(t, slide_us).alias("_last")


def range_counts(ranges: DataFrame, keys: list[str], size, slide, count_col: str = "count") -> DataFrame:
    """Rows per (window, keys) from the range of windows each counts in (``window_range``)."""
    return _in_windows(_range_totals(ranges, keys, keys, size, slide), keys, size, slide, count_col)


def top_counts(ranges: DataFrame, group: list[str], item: str, size, slide, n: int, count_col: str = "count",
               parts: int = 2, buckets: int | None = None) -> DataFrame:
    """The ``n`` items with the largest ``range_counts`` per window and ``group``, ties by
    smaller ``item``, with their ``rank``.

    An item's count stays the same for some windows. Of items that share these windows, only
    the first ``n`` can be among the best of any, so the others are left out before counts are
    spread over windows. A group's items are compared in ``parts`` first, each in one task."""
    keys = [*group, "_part", item]
    parted = ranges.withColumn("_part", F.pmod(F.xxhash64(item), F.lit(parts)))
    totals = _range_totals(parted, keys, keys[:-1], size, slide, buckets)
    alike = top_n(totals, [*keys[:-1], "_stretch", "_at", "_next"], [F.desc("_total"), F.asc(item)], n, "_place")
    counts = _in_windows(alike, [*group, item], size, slide, count_col)
    return top_n(counts, ["window_end", *group], [F.desc(count_col), F.asc(item)], n)


def _range_totals(ranges: DataFrame, keys: list[str], near: list[str], size, slide, buckets: int | None = None) -> DataFrame:
    """``_total`` rows per keys in the windows that start from ``_at`` until before ``_next``.
    What is equal in ``near`` and the stretch of time comes into one task.

    Equal ranges are counted first. Each then adds its count where it begins and takes it away
    after its end, so that the running total along a key's windows is their count, and no table
    of all windows has to be grouped. Stretches of time are counted apart, to which ranges are
    cut, so a busy key is spread over many tasks."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    width = -(-24 * size_us // slide_us) * slide_us
    counted = ranges.where("_first <= _last").groupBy("_first", "_last", *keys).agg(F.count(F.lit(1)).alias("_n"))
    placed = counted.withColumn("_stretch", F.explode(F.sequence(
        floor_to(F.col("_first"), width), F.col("_last"), F.lit(width)))).repartition(
            buckets or default_buckets(ranges.sparkSession), *near, "_stretch")
    begins = F.struct(F.greatest("_first", "_stretch").alias("at"), F.col("_n").alias("n"))
    after = F.least(F.col("_last"), F.col("_stretch") + F.lit(width - slide_us)) + F.lit(slide_us)
    steps = placed.select(*keys, "_stretch", F.explode(F.array(
        begins, F.struct(after.alias("at"), (-F.col("_n")).alias("n")))).alias("_step")).select(
            *keys, "_stretch", F.col("_step.at").alias("_at"), F.col("_step.n").alias("_n"))
    along = Window.partitionBy(*keys, "_stretch").orderBy("_at")
    totals = steps.select(*keys, "_stretch", "_at", F.sum("_n").over(along).alias("_total"), F.lead("_at").over(along).alias("_next"))
    return totals.where("_total > 0 AND _next > _at")


def _in_windows(totals: DataFrame, keys: list[str], size, slide, count_col: str) -> DataFrame:
    """``_range_totals`` with a row for every window."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    start = F.explode(F.sequence(F.col("_at"), F.col("_next") - F.lit(slide_us), F.lit(slide_us)))
    return totals.select(start.alias("_start"), *keys, "_total").select(
        from_epoch_us(F.col("_start")).alias("window_start"),
        from_epoch_us(F.col("_start") + F.lit(size_us)).alias("window_end"), *keys, F.col("_total").alias(count_col))


def pane_sweep_counts(df: DataFrame, ts: str, keys: list[str], size, slide,
                      count_col: str = "count", bucket_windows: int = 24,
                      weight: str | None = None) -> DataFrame:
    """Sliding-window counts from per-pane counts (needs ``size % slide == 0``).

    A pane is one ``slide`` of time; window ``s`` (in pane units) covers panes
    ``s .. s + ratio - 1``. Panes are grouped in buckets of
    ``ratio * bucket_windows`` panes; each bucket computes the windows that
    start inside it, after receiving copies of the panes of the next bucket
    that its last windows reach. Inside a bucket every position gets a
    running total ``P`` of pane counts, and window ``s`` counts
    ``P(s + ratio - 1) - P(s - 1)``: a fixed-offset ``lead`` and a ``lag``,
    so each window costs O(1) however wide it is. With ``weight``, rows are
    pre-aggregated counts (for example panes kept by a streaming job).
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("pane sweep needs a size that is a multiple of the slide")
    ratio = size_us // slide_us
    width = ratio * bucket_windows
    pane = F.floor(epoch_us(ts) / F.lit(slide_us)).cast("long")
    measure = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    panes = df.groupBy(*keys, pane.alias("_pos")).agg(measure.alias("_cnt"))
    # Buckets whose windows reach this pane: its own, and the one holding the
    # earliest window start that still covers it.
    home = F.floor(F.col("_pos") / F.lit(width)).cast("long")
    reach = F.floor((F.col("_pos") - F.lit(ratio - 1)) / F.lit(width)).cast("long")
    placed = panes.withColumn("_bucket", F.explode(F.array_distinct(F.array(home, reach))))
    # Candidate window starts [a, b]: inside the bucket and at most ratio - 1
    # panes before a pane; positions run on to b + ratio - 1 for the lead.
    extent = placed.groupBy(*keys, "_bucket").agg(F.min("_pos").alias("_lo"),
                                                 F.max("_pos").alias("_hi"))
    a = F.greatest(F.col("_lo") - F.lit(ratio - 1), F.col("_bucket") * F.lit(width))
    b = F.least(F.col("_hi"), F.col("_bucket") * F.lit(width) + F.lit(width - 1))
    spine = (extent.where(a <= b)
             .select(*keys, "_bucket", b.alias("_last"),
                     F.explode(F.sequence(a, b + F.lit(ratio - 1))).alias("_pos"))
             .withColumn("_cnt", F.lit(0).cast("long"))
             .withColumn("_spine", F.lit(1)))
    both = placed.withColumn("_spine", F.lit(0)).withColumn(
        "_last", F.lit(None).cast("long")).unionByName(spine)
    order = Window.partitionBy(*keys, "_bucket").orderBy("_pos", "_spine")
    running = both.withColumn("_run", F.sum("_cnt").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    positions = running.where(F.col("_spine") == 1)
    along = Window.partitionBy(*keys, "_bucket").orderBy("_pos")
    counted = positions.withColumn(
        "_n", F.lead("_run", ratio - 1).over(along) - F.coalesce(F.lag("_run", 1).over(along),
                                                                  F.lit(0)))
    starts = counted.where((F.col("_pos") <= F.col("_last")) & (F.col("_n") > 0))
    start_us = F.col("_pos") * F.lit(slide_us)
    return starts.select(
        from_epoch_us(start_us).alias("window_start"),
        from_epoch_us(start_us + F.lit(size_us)).alias("window_end"),
        *keys, F.col("_n").cast("long").alias(count_col))
