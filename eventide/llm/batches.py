"""Arrow helpers shared by the operators that run Python on executors.

``map_documents`` streams (id, text) rows through a function in slices of
bounded text size. ``Words`` splits and hashes the words of a slice with array
operations over its bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from eventide.session import ship_package

SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes;
    a longer text gets a slice of its own."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_documents(docs: DataFrame, columns: list, run: Callable, schema: str,
                  start: Callable = lambda: None) -> DataFrame:
    """Apply ``run(state, slice)`` to slices of ``columns``, the last of which
    is the text. ``start`` makes the state once in each task."""
    ship_package(docs.sparkSession)
    names = [f"c{i}" for i in range(len(columns))]
    picked = docs.select(*[F.col(c).alias(n) if isinstance(c, str) else c.alias(n)
                           for c, n in zip(columns, names)])

    def task(batches):
        state = start()
        for batch in batches:
            for part in slices(batch, names[-1]):
                out = run(state, part)
                if out is not None:
                    yield out

    return picked.mapInArrow(task, schema)


def fold(column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: Column, most: int) -> DataFrame:
    """At most about ``most`` labelled documents outside fold 0 of 5, as
    (doc_id, label, text). Rows are picked by a hash of their id, so the same
    documents are picked every time. Rows without a label or id are left out."""
    picked = labels.select("doc_id", label.cast("int").alias("label")).where(
        (fold("doc_id", 5) != 0) & F.col("label").isNotNull() & F.col("doc_id").isNotNull()
    ).groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, most / max(1, picked.count()))
    picked = picked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Bounded by ``most``, so small enough to send to every task.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")


def train_in_one_task(examples: DataFrame, train: Callable, dtype: str = "<f4") -> np.ndarray:
    """Run ``train(rows)`` over a bounded set of (doc_id, label, features)
    rows in one task, in an order fixed by their ids, and fetch the weights."""

    def task(batches):
        weights = train(row for batch in batches for row in
                        zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(dtype).tobytes()], pa.binary())], ["w"])

    rows = examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = rows.mapInArrow(task, "w binary").first()
    return np.frombuffer(found[0], dtype) if found else train(iter(())).astype(dtype)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
SPACE_AND_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_POWER = 0x5851F42D4C957F2D
_POWERS: list = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and of its inverse."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 2)
        _POWERS[:] = [np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, p, np.uint64))])
                      for p in (_POWER, pow(_POWER, -1, 1 << 64))]
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's bounds; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


class Words:
    """The words of a slice of texts: maximal runs without ASCII white space (or
    without the bytes marked in ``breaks``), with A-Z lower-cased.

    ``hashes`` has a 64-bit hash for each word, ``doc`` the row it stands in and
    ``bounds`` where each row's words begin and end.
    """

    def __init__(self, texts: pa.Array, breaks: np.ndarray = _SPACE):
        data, offsets = text_bytes(texts)
        self.rows = len(texts)
        solid = np.ones(len(data) + 2, bool)
        solid[0] = solid[-1] = False
        solid[1:-1] = ~breaks[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(solid[1:] & (edge | ~solid[:-1]))
        self.ends = np.flatnonzero(solid[:-1] & (edge | ~solid[1:]))
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.doc = np.repeat(np.arange(self.rows), self.counts)
        if len(self.starts) == 0:
            self.hashes = np.zeros(0, np.uint64)
            return
        lengths = self.ends - self.starts
        up, down = powers(len(data) + 1)
        # A word's sum of letter * power, shifted to the power of its start.
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[data]] * up[:-1], out=sums[1:])
        self.hashes = (sums[self.ends] - sums[self.starts]) * down[self.starts]
        self.hashes = mix(self.hashes + lengths.astype(np.uint64))

    def grams(self, size: int, gaps: tuple = ()) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` adjacent words (or of the words at the offsets
        ``gaps``) and the row of each."""
        offsets = gaps or tuple(range(size))
        n = len(self.hashes) - offsets[-1]
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.full(n, np.uint64(len(offsets) * 31 + offsets[-1]))
        for i, k in enumerate(offsets):
            total = total * np.uint64(0xD6E8FEB86659FD93) + self.hashes[k:n + k]
        whole = self.doc[:n] == self.doc[offsets[-1]:]
        return mix(total[whole]), self.doc[:n][whole]
