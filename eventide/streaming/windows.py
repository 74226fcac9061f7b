"""Counts over wide sliding windows on a stream: two stateful steps in one query.

Spark first counts each slide's rows, in every task before the shuffle. These counts go on
to blocks of time as long as a window: a block has the windows that start in it, which
reach into the next block and no further. A block keeps its counts as one array and gives
each window once, when the watermark has passed its end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.functions.timecols import duration_us
from eventide.session import ship_package
from eventide.streaming.process import prepare_state


class WindowsOfBlock(StatefulProcessor):
    def __init__(self, size: int, slide: int):
        self.size, self.slide, self.ratio = size, slide, size // slide

    def init(self, handle) -> None:
        self.handle = handle
        self.held = handle.getValueState("held", "counts binary, given int, wake long")

    def load(self):
        if not self.held.exists():
            return np.zeros(2 * self.ratio, np.int64), 0, None
        counts, given, wake = self.held.get()
        return np.frombuffer(counts, "<i8").copy(), given, wake

    def windows(self, counts: np.ndarray) -> np.ndarray:
        """The count of each window that starts in the block."""
        run = np.concatenate([[0], np.cumsum(counts)])
        return run[self.ratio:2 * self.ratio] - run[:self.ratio]

    def save(self, block: int, counts: np.ndarray, given: int, wake: int | None) -> None:
        filled = np.flatnonzero(self.windows(counts)[given:])
        soonest = -(-(block * self.size + (given + int(filled[0])) * self.slide + self.size) // 1000) if len(filled) else None
        if soonest != wake:
            if wake is not None:
                self.handle.deleteTimer(wake)
            if soonest is not None:
                self.handle.registerTimer(soonest)
        self.held.update((counts.astype("<i8").tobytes(), given, soonest))

    def handleInputRows(self, key, rows, timerValues):
        counts, given, wake = self.load()
        for pdf in rows:
            np.add.at(counts, pdf["place"].to_numpy(), pdf["n"].to_numpy())
        self.save(key[0], counts, given, wake)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        counts, given, _ = self.load()
        first = key[0] * self.size + self.size
        passed = (timerValues.getCurrentWatermarkInMs() * 1000 - first) // self.slide + 1
        upto = int(min(self.ratio, max(given, passed)))
        found = self.windows(counts)[given:upto]
        at = np.flatnonzero(found)
        if upto < self.ratio:
            self.save(key[0], counts, upto, None)
        else:
            self.held.clear()
        if len(at):
            end = first + (given + at) * self.slide
            yield pd.DataFrame({"window_start": pd.to_datetime(end - self.size, unit="us"),
                                "window_end": pd.to_datetime(end, unit="us"), "event_count": found[at]})

    def close(self) -> None:
        pass


def sliding_counts_stream(rows: DataFrame, ts: str, size, slide, delay: str = "1 minute") -> DataFrame:
    """window_start, window_end and event_count of every sliding window that holds a row of
    the stream, once no row can change it any more. ``size`` is a multiple of ``slide``.
    Rows more than ``delay`` behind the latest one are dropped."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("the size has to be a multiple of the slide")
    ship_package(rows.sparkSession)
    prepare_state(rows.sparkSession, WindowsOfBlock)
    panes = (rows.withWatermark(ts, delay).groupBy(F.window(ts, f"{slide_us} microseconds").alias("pane"))
             .agg(F.count("*").alias("n")))
    start = F.unix_micros("pane.start")
    home = F.floor(start / size_us)
    blocks = panes.select(F.window_time("pane").alias("at"), "n", start.alias("start"),
                          F.explode(F.array(home, home - 1)).alias("block"))
    placed = blocks.withColumn("place", F.floor((F.col("start") - F.col("block") * size_us) / slide_us))
    return placed.groupBy("block").transformWithStateInPandas(
        WindowsOfBlock(size_us, slide_us), "window_start timestamp, window_end timestamp, event_count long",
        "append", "EventTime")
