"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import negatives

SCHEMA = "vec_id long, label int, vector array<float>, anchor int, cell int"


def expected(rows, anchor, positives=5, count=10):
    sound = [(i, l, [math.floor(256 * float(np.float32(x))) for x in v]) for i, l, v in rows
             if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, vector in sound:
        if not anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, l) for j, l, v in sound)
        for p, j, _ in [x for x in scored if x[2] == label and x[1] != i][:positives]:
            fit = [(s, k) for s, k, l in scored if l != label and 30 * -p <= 100 * -s <= 90 * -p][:count]
            out += [(i, j, r + 1, k, -p, -s) for r, (s, k) in enumerate(fit)]
    return sorted(out)


def made_up_rows(count, size=9):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, size))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(12)] + rng.normal(size=size) / 3).tolist()) for i in range(count)]
    rows += [(count + i, i % 3, rows[0][2]) for i in range(300)]  # many equal vectors
    return rows + [(9001, None, rows[1][2]), (9002, 1, None), (9010, 1, [float("nan")] * size), (None, 1, rows[1][2]),
                   (9020, 1, [None] * size), (9030, 2, [float("inf")] * size), (9040, 1, rows[2][2][:4]), (9050, 1, [])]


def test_equals_brute_force(spark, monkeypatch):
    rows = made_up_rows(1500)
    frame = spark.createDataFrame([(*r, 7, 7) for r in rows], SCHEMA)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 50)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, sample=500)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(3)
    left, right = rng.normal(size=6), rng.normal(size=9)
    found = list(negatives.cells_by_bound(left, right))
    assert sorted(c for _, c in found) == [(i, j) for i in range(6) for j in range(9)]
    assert [b for b, _ in found] == sorted((a + b for a in left for b in right), reverse=True)


def test_search_stops_before_the_last_cell(monkeypatch):
    """Rows around distant centres: an anchor's own surroundings settle its results."""
    rng = np.random.default_rng(4)
    rows = np.floor(256 * (np.eye(8)[rng.integers(8, size=4000)] * 9 + rng.normal(size=(4000, 8)) / 9)).astype(np.int64)
    books = [negatives.learn_codebook(rows[:, :4].astype(float), 8), negatives.learn_codebook(rows[:, 4:].astype(float), 8)]
    cells = negatives.nearest(rows[:, :4], books[0]) * negatives.MOST_CODEWORDS + negatives.nearest(rows[:, 4:], books[1])
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"cell": cells.astype(np.int32), "vec_id": np.arange(4000), "label": np.zeros(4000, np.int64),
                                        "vector": [v.astype("<i4").tobytes() for v in rows]})
    offered = []
    monkeypatch.setattr(negatives.Wanted, "add", lambda self, ids, scores, add=negatives.Wanted.add: (
        offered.append(len(ids)), add(self, ids, scores)))
    window = negatives.Wanted(-math.inf, math.inf, 5)
    negatives.visit(batch, books, (np.array([0]), np.array([0]), rows[:1].astype(float)), [[window]], True)
    scores = rows[1:] @ rows[0]
    assert window.scores.tolist() == sorted(scores.tolist(), reverse=True)[:5] and sum(offered) < 2000


def test_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0], 0, 0)], SCHEMA)
    assert negatives.hard_negatives(alone, F.lit(True)).count() == 0
