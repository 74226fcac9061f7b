"""Toxicity scores from logistic regression over hashed words, word pairs and
skip-grams, trained by follow-the-regularized-leader (FTRL-proximal).

Each coordinate has its own learning rate, and L1 regularization leaves most
weights at exactly zero, so that the model is small enough to broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.batches import (
    SPACE_AND_PUNCTUATION, Words, fold, map_documents, train_in_one_task, training_rows,
)
from eventide.sources.tables import table_path

BITS = 20
TRAINING_DOCUMENTS = 15_000


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed index and row of every word, adjacent pair and pair around one word."""
    parts = [words.grams(1), words.grams(2), words.grams(2, gaps=(0, 2))]
    return (np.concatenate([h >> np.uint64(64 - BITS) for h, _ in parts]).astype(np.int64),
            np.concatenate([d for _, d in parts]))


def ftrl(rows, alpha: float = 0.5, beta: float = 1.0, l1: float = 5.0, l2: float = 1.0,
         passes: int = 3) -> np.ndarray:
    """Weights from (label, features present) rows; the last weight is the bias."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    examples = list(rows)
    for label, present in examples * passes:
        at = np.append(np.frombuffer(present, "<i4"), size - 1)
        zi, ni = z[at], n[at]
        root = np.sqrt(ni)
        w = np.where(np.abs(zi) <= l1, 0, (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2))
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        z[at] += gradient - (np.sqrt(ni + gradient ** 2) - root) / alpha * w
        n[at] += gradient ** 2
    w = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn weights from at most about ``most`` labelled documents outside the held-out fold."""

    def run(_, part):
        at, doc = features(Words(part.column("c2"), SPACE_AND_PUNCTUATION))
        keys = np.unique(doc << BITS | at)
        bounds = np.searchsorted(keys, np.arange(part.num_rows + 1) << BITS)
        present = (keys & (1 << BITS) - 1).astype("<i4")
        return pa.RecordBatch.from_arrays(
            [part.column("c0"), part.column("c1"),
             pa.array([present[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
            ["doc_id", "label", "present"])

    rows = training_rows(docs, labels, F.col("toxic"), most)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return train_in_one_task(map_documents(rows, ["doc_id", "label", "text"], run,
                                           f"doc_id {kind}, label int, present binary"), ftrl)


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1) of every row's whole text, which is its only
    input. A null or empty text gets the score of the bias alone."""
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def start():
        w = np.zeros((1 << BITS) + 1)
        w[shared.value[0]] = shared.value[1]
        return w

    def run(w, part):
        at, doc = features(Words(part.column("c1"), SPACE_AND_PUNCTUATION))
        heavy = w[at] != 0
        keys = np.unique(doc[heavy] << BITS | at[heavy])
        total = np.bincount(keys >> BITS, w[keys & (1 << BITS) - 1], part.num_rows) + w[-1]
        return pa.RecordBatch.from_arrays(
            [part.column("c0"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_documents(docs, ["doc_id", "text"], run, f"doc_id {kind}, score double", start)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with a model learnt from the labels outside fold 0 of 5."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    weights = fit_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return score_toxicity(docs, weights).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
