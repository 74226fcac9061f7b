"""Quality grades from ordinal regression on hashed text features.

A cumulative-link model with logistic link: one weight vector, shared by all
grades, gives each text a score, and ordered thresholds cut the score into
grades, P(grade >= k) = sigmoid(score - threshold[k]). The expected grade ranks
texts; the tail probability selects them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.batches import (
    Words, map_documents, mix, text_bytes, train_in_one_task, training_rows,
)
from eventide.sources.tables import table_path

BITS = 16
TRAINING_DOCUMENTS = 15_000

# 1: capital letter, 2: small letter or any other non-ASCII byte, 3: digit; others stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[65:91] = 1
_SHAPE[97:123] = _SHAPE[128:] = 2
_SHAPE[48:58] = 3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hashed index, value) of a slice of texts. The features are the words,
    the forms of the last three and first two bytes of each word (capitals, small
    letters, digits, punctuation), pairs of such forms, and how often a word
    repeats the one before; values are square roots of their shares."""
    words, (data, _) = Words(texts), text_bytes(texts)
    n = len(words.hashes)
    if n == 0:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    shape, last = _SHAPE[data], words.ends - 1
    form = np.zeros(n, np.uint64)
    for at in (words.starts, np.minimum(words.starts + 1, last), last,
               np.maximum(last - 1, words.starts), np.maximum(last - 2, words.starts)):
        form = form << np.uint64(8) | shape[at]
    form = mix(form)
    pairs = mix(form[:-1] * np.uint64(3) + form[1:])
    again = np.where((words.hashes[1:] == words.hashes[:-1]) & (words.doc[1:] == words.doc[:-1]),
                     np.uint64(1 << 62), np.uint64(1 << 61))
    rows = np.concatenate([words.doc, words.doc, words.doc[1:], words.doc[1:]])
    at = np.concatenate([words.hashes, form, pairs, again]) >> np.uint64(64 - BITS)
    keys, counts = np.unique(rows << BITS | at.astype(np.int64), return_counts=True)
    rows = keys >> BITS
    return rows, keys & (1 << BITS) - 1, np.sqrt(counts / words.counts[rows])


def fit_ordinal(rows, grades: int, passes: int = 4, rate: float = 0.2, decay: float = 1e-5) -> np.ndarray:
    """Weights followed by the ``grades - 1`` rising thresholds, by stochastic
    gradient ascent on the likelihood with per-coordinate rates."""
    size = 1 << BITS
    w, seen = np.zeros(size), np.full(size, 1e-6)
    cuts = np.linspace(-1, 1, grades - 1) if grades > 2 else np.zeros(1)
    examples = [(g, np.frombuffer(x, [("at", "<i4"), ("x", "<f4")])) for g, x in rows]
    for step in range(passes):
        for grade, x in examples:
            score = w[x["at"]] @ x["x"]
            tail = np.concatenate([[1.0], 1 / (1 + np.exp(-np.clip(score - cuts, -30, 30))), [0.0]])
            slope = tail * (1 - tail)
            chance = max(tail[grade] - tail[grade + 1], 1e-9)
            gradient = (slope[grade] - slope[grade + 1]) / chance * x["x"] - decay * w[x["at"]]
            seen[x["at"]] += gradient ** 2
            w[x["at"]] += rate * gradient / np.sqrt(seen[x["at"]])
            if grade > 0:
                cuts[grade - 1] -= 0.02 / (1 + step) * slope[grade] / chance
            if grade < grades - 1:
                cuts[grade] += 0.02 / (1 + step) * slope[grade + 1] / chance
            cuts = np.maximum.accumulate(cuts)
    return np.concatenate([w, cuts])


def fit_quality(docs: DataFrame, ratings: DataFrame, grades: int, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn from at most about ``most`` documents with a rating (doc_id, grade
    from 0 to ``grades`` - 1) outside fold 0 of 5."""

    def run(_, part):
        rows, at, x = features(part.column("c2"))
        packed = np.empty(len(at), [("at", "<i4"), ("x", "<f4")])
        packed["at"], packed["x"] = at, x
        bounds = np.searchsorted(rows, np.arange(part.num_rows + 1))
        return pa.RecordBatch.from_arrays(
            [part.column("c0"), part.column("c1"),
             pa.array([packed[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
            ["doc_id", "label", "features"])

    rows = training_rows(docs, ratings, F.col("grade"), most)
    kind = docs.schema["doc_id"].dataType.simpleString()
    examples = map_documents(rows, ["doc_id", "label", "text"], run,
                             f"doc_id {kind}, label int, features binary")
    return train_in_one_task(examples, lambda rows: fit_ordinal(rows, grades))


def grade_texts(docs: DataFrame, model: np.ndarray, wanted: int = 1) -> DataFrame:
    """doc_id, expected_grade, p_wanted = P(grade >= ``wanted``) and
    kept = p_wanted >= 0.5 for every row, from its whole text.

    Null and empty texts and texts of white space have nothing to keep: grade 0,
    probability 0, not kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(_, part):
        w, cuts = shared.value[:1 << BITS], shared.value[1 << BITS:]
        rows, at, x = features(part.column("c1"))
        score = np.bincount(rows, w[at] * x, part.num_rows)
        tail = 1 / (1 + np.exp(-np.clip(score[:, None] - cuts, -30, 30)))
        tail[np.bincount(rows, minlength=part.num_rows) == 0] = 0
        return pa.RecordBatch.from_arrays(
            [part.column("c0"), pa.array(tail.sum(axis=1).astype(float)), pa.array(tail[:, wanted - 1].astype(float)),
             pa.array(tail[:, wanted - 1] >= 0.5)], ["doc_id", "expected_grade", "p_wanted", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_documents(docs, ["doc_id", "text"], run,
                         f"doc_id {kind}, expected_grade double, p_wanted double, kept boolean")


def ratings(labels: DataFrame) -> DataFrame:
    """Three grades from the labels: 0 poor text, 1 sound but toxic, 2 sound and
    clean. A missing toxic mark counts as clean; without a quality mark there is no grade."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality").isNull(), None)
                         .when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))


def learn_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    return fit_quality(docs, ratings(labels), grades=3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document; ``kept`` marks those likely to be sound text."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = learn_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return grade_texts(docs, model)
