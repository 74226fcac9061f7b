"""Hard negatives: vectors of another label that are nearly as close to an anchor as its
positives, found through an inverted multi-index.

Each half of the vectors has a codebook; a pair of codewords is a cell, and the index
keeps the rows by cell. For an anchor, a half's codeword and the radius of its rows bound
the half's part of the inner product. A heap visits the cells by the sum of both bounds
and stops once no later cell can change the anchor's results.
"""

from __future__ import annotations

import heapq
import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.session import checkpoint_dir, default_buckets, ship_package

SCALE = 256
LARGEST = 1 << 28
ANCHORS_AT_ONCE = 8192
CELL_ROWS = 64
MOST_CODEWORDS = 256
GROUP_ROWS = 512


def whole_numbers(vectors: list, size: int) -> np.ndarray:
    """Each component times SCALE, rounded down; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.clip(np.floor(out * SCALE), -LARGEST, LARGEST)


def learn_codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """At most ``size`` centres of ``points``, by Lloyd's rounds from spread-out rows."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(size, len(centres))).astype(int)]
    for _ in range(rounds):
        home = nearest(points, centres)
        held = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def build_index(rows: DataFrame, path: str, size: int, sample: int) -> list[np.ndarray]:
    """Write (cell, vec_id, label, vector) for all ``rows`` to ``path``, ordered by cell,
    and return both codebooks, learnt from about ``sample`` rows."""
    count = rows.count()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count // sample)))
    picked = whole_numbers([r.vector for r in rows.where(share == 0).orderBy("vec_id").select("vector").collect()], size)
    words = min(MOST_CODEWORDS, max(1, round(math.sqrt(count / CELL_ROWS))))
    half = size // 2
    picked = picked if len(picked) else np.zeros((1, size))
    books = [learn_codebook(part, words) for part in (picked[:, :half], picked[:, half:])]
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def place(batches):
        for batch in batches:
            vectors = whole_numbers(batch.column("vector").to_pylist(), size)
            left, right = (nearest(v, b) for v, b in zip((vectors[:, :half], vectors[:, half:]), shared.value))
            yield pa.RecordBatch.from_arrays(
                [pa.array((left * MOST_CODEWORDS + right).astype(np.int32)), batch.column("vec_id"), batch.column("label"),
                 pa.array([v.tobytes() for v in vectors.astype("<i4")], pa.binary())], ["cell", "vec_id", "label", "vector"])

    placed = rows.select("vec_id", "label", "vector").mapInArrow(place, "cell int, vec_id long, label long, vector binary")
    # The id keeps a cell with very many rows from filling one task.
    placed.repartitionByRange(default_buckets(rows.sparkSession), "cell", F.xxhash64("vec_id")).sortWithinPartitions(
        "cell").write.parquet(path)
    return books


def cells_by_bound(left: np.ndarray, right: np.ndarray):
    """Pairs of codewords by falling sum of their bounds."""
    a, b = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap = [(-(left[a[0]] + right[b[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, (a[i], b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(left[a[i]] + right[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(left[a[i + 1]] + right[b[0]]), i + 1, 0))


class Wanted:
    """The best ``count`` rows for one window of scores: ``low`` to ``high``."""

    def __init__(self, low: float, high: float, count: int):
        self.low, self.high, self.count = low, high, count
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def least(self) -> float:
        """No row below this can change the result."""
        return self.scores[-1] if len(self.scores) == self.count else self.low

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fit = (scores >= self.least()) & (scores <= self.high)
        if fit.any():
            ids, scores = np.concatenate([self.ids, ids[fit]]), np.concatenate([self.scores, scores[fit]])
            order = np.lexsort((ids, -scores))[:self.count]
            self.ids, self.scores = ids[order], scores[order]


def visit(batch: pa.RecordBatch, books: list, anchors: tuple, wanted: list, same: bool) -> None:
    """Offer a batch of the index to each anchor's windows, best cells first."""
    ids, labels, vectors = anchors
    cells, names, kinds = (batch.column(c).to_numpy() for c in ("cell", "vec_id", "label"))
    rows = np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i4").reshape(len(cells), -1)
    # Sums of products are exact as doubles up to 2**53.
    exact = np.abs(rows).max(initial=0) * np.abs(vectors).max(initial=0) * rows.shape[1] < 2 ** 53
    rows = rows.astype(np.float64 if exact else np.int64)
    half, bounds, codes = rows.shape[1] // 2, [], []
    for part, book, code in ((slice(0, half), books[0], cells // MOST_CODEWORDS), (slice(half, None), books[1], cells % MOST_CODEWORDS)):
        found, at = np.unique(code, return_inverse=True)
        radius = np.zeros(len(found))
        np.maximum.at(radius, at, np.sqrt(np.square(rows[:, part] - book[code]).sum(axis=1)))
        sizes = np.sqrt(np.square(vectors[:, part]).sum(axis=1))
        bound = vectors[:, part] @ book[found].T + sizes[:, None] * radius
        # Rounding must not push a bound below a score.
        bounds.append(bound + 1e-9 * (1 + np.abs(bound) + sizes[:, None] * (radius + np.abs(book).max(initial=0) * half)))
        codes.append(at)
    pair = codes[0] * (codes[1].max() + 1) + codes[1]
    order = np.argsort(pair, kind="stable")
    found, starts = np.unique(pair[order], return_index=True)
    places = {divmod(int(p), int(codes[1].max()) + 1): order[a:b] for p, a, b in zip(found, starts, [*starts[1:], len(order)])}
    for i, windows in enumerate(wanted):
        if not windows:
            continue
        anchor, waiting, held = vectors[i].astype(rows.dtype), [], 0

        def offer():
            at = np.concatenate(waiting)
            at = at[((kinds[at] == labels[i]) == same) & (names[at] != ids[i])]
            scores = rows[at] @ anchor
            for window in windows:
                window.add(names[at], scores)

        for bound, cell in cells_by_bound(bounds[0][i], bounds[1][i]):
            if bound < min(w.least() for w in windows):
                break
            if cell in places:
                waiting.append(places[cell])
                held += len(places[cell])
            if held >= GROUP_ROWS:
                offer()
                waiting, held = [], 0
        if waiting:
            offer()


def nearest_rows(index: DataFrame, books: list, anchors: tuple, windows: list, count: int, same: bool) -> DataFrame:
    """The best ``count`` rows (anchor, window, rank, vec_id, score) of the index for each
    window (low, high) of each anchor, among those of the ``same`` label or the others."""
    shared = index.sparkSession.sparkContext.broadcast((books, anchors, windows))

    def task(batches):
        books, anchors, windows = shared.value
        wanted = [[Wanted(low, high, count) for low, high in w] for w in windows]
        for batch in batches:
            if batch.num_rows:
                visit(batch, books, anchors, wanted, same)
        rows = [(i, j, int(v), int(s)) for i, ws in enumerate(wanted) for j, w in enumerate(ws) for v, s in zip(w.ids, w.scores)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["anchor", "window", "vec_id", "score"])

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return (index.mapInArrow(task, "anchor long, window long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, sample: int = 20_000) -> DataFrame:
    """For each row of ``rows`` (vec_id, label, vector) that is an ``anchor`` and each of its
    ``positives`` closest rows of the same label, the ``negatives`` closest rows of other
    labels that score between ``low`` and ``high`` percent of the positive: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Scores are inner products of the components times 256, rounded down; components beyond
    2**20 count as that. Equal scores go by the smaller vec_id. Rows with a null id or label
    or with a null or non-finite component take no part; shorter vectors end in zeros.
    Repeated rows each count, but none is its own positive. Other columns are not read. The
    codebooks are learnt from about ``sample`` rows; all rows are indexed and searched.
    Anchors go in blocks of bounded size."""
    spark = rows.sparkSession
    ship_package(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"),
                        anchor.alias("anchor")).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    size, count = sound.agg(F.max(F.size("vector")), F.count(F.when(F.col("anchor"), 1))).first()
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    result = spark.createDataFrame([], schema)
    if not count:
        return result
    path = f"{checkpoint_dir(spark)}/vector-index-{uuid.uuid4().hex}"
    books = build_index(sound, path, max(2, size), sample)
    index = spark.read.parquet(path)
    blocks = math.ceil(count / ANCHORS_AT_ONCE)
    for block in range(blocks):
        here = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block
        found = sound.where(F.col("anchor") & here).orderBy("vec_id").select("vec_id", "label", "vector").collect()
        anchors = (np.array([r.vec_id for r in found]), np.array([r.label for r in found]),
                   whole_numbers([r.vector for r in found], max(2, size)))
        every = [[(-math.inf, math.inf)] for _ in found]
        closest: list = [[] for _ in found]
        for r in nearest_rows(index, books, anchors, every, positives, True).orderBy("anchor", "rank").collect():
            closest[r.anchor].append((r.vec_id, r.score))
        windows = [[(-(-low * s // 100), high * s // 100) for _, s in c] for c in closest]
        pairs = spark.createDataFrame(
            [(i, j, int(anchors[0][i]), v, s) for i, c in enumerate(closest) for j, (v, s) in enumerate(c)],
            "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        result = result.union(nearest_rows(index, books, anchors, windows, negatives, False).join(pairs, ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
