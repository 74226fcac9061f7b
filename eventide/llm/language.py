"""Language identification with hyperdimensional letter profiles.

Each letter has a fixed random vector of +1 and -1. A trigram's vector is the
product of its letters' vectors, rotated by their position; a text's vector is
the sum over its trigrams, and a language's prototype the sum of the unit
vectors of its texts. A text gets the language whose prototype has the largest
cosine with it.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.llm.batches import fold, map_documents, mix
from eventide.sources.tables import table_path

DIMENSIONS = 1024
ROWS_AT_ONCE = 64
TRIGRAMS_AT_ONCE = 4096
LETTER_BITS = 21  # enough for every code point


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The random vector of each letter, made from its code point: DIMENSIONS signs as bits."""
    words = DIMENSIONS // 64
    return mix(codes[:, None].astype(np.uint64) * np.uint64(words) + np.arange(1, words + 1, dtype=np.uint64))


class LetterProfiles:
    """Turns texts into hypervectors."""

    def __init__(self):
        # Letters are lower-cased; everything else, 0, is the gap between words.
        self.letter = np.zeros(sys.maxunicode + 1, np.int32)
        for code in range(sys.maxunicode + 1):
            if chr(code).isalpha():
                self.letter[code] = ord(chr(code).lower()[0])

    def vectors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """A unit vector for each text, and whether it has a letter."""
        codes = [np.frombuffer((t or "").encode("utf-32-le", "replace"), "<u4") for t in texts]
        gap = np.zeros(1, "<u4")
        flat = self.letter[np.concatenate([x for c in codes for x in (gap, c, gap)])]
        doc = np.repeat(np.arange(len(texts)), [len(c) + 2 for c in codes])
        lettered = np.bincount(doc[flat > 0], minlength=len(texts)) > 0
        keep = np.append(True, (flat[1:] > 0) | (flat[:-1] > 0) | (doc[1:] != doc[:-1]))
        flat, doc = flat[keep].astype(np.int64), doc[keep]
        grams = (flat[:-2] << LETTER_BITS | flat[1:-1]) << LETTER_BITS | flat[2:]
        inside = (doc[:-2] == doc[2:]) & (flat[1:-1] > 0)
        total = self.bundle(grams[inside], doc[:-2][inside], len(texts))
        return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9), lettered

    def bundle(self, grams: np.ndarray, doc: np.ndarray, texts: int) -> np.ndarray:
        """The sum of each text's trigram vectors, a bounded number of different trigrams at a time."""
        order = np.argsort(grams)
        grams, doc = grams[order], doc[order]
        new = np.append(True, grams[1:] != grams[:-1])[:len(grams)]
        place, seen = np.cumsum(new) - 1, grams[new]
        total = np.zeros((texts, DIMENSIONS), np.float32)
        for start in range(0, len(seen), TRIGRAMS_AT_ONCE):
            some = seen[start:start + TRIGRAMS_AT_ONCE]
            low, high = np.searchsorted(place, [start, start + len(some)])
            counts = np.bincount(doc[low:high] * len(some) + place[low:high] - start, minlength=texts * len(some))
            # Exclusive or of bits is the product of signs; letters are rotated by their place.
            bound = np.zeros((len(some), DIMENSIONS // 64), np.uint64)
            for shift in range(3):
                letters, at = np.unique(some >> shift * LETTER_BITS & (1 << LETTER_BITS) - 1, return_inverse=True)
                bound ^= np.roll(letter_vectors(letters), shift, axis=1)[at]
            signs = np.unpackbits(bound.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
            total += counts.reshape(texts, len(some)).astype(np.float32) @ signs
        return total


@lru_cache(maxsize=1)
def letter_profiles() -> LetterProfiles:
    """One copy for all tasks of a Python worker."""
    return LetterProfiles()


def _rows(part: pa.RecordBatch):
    for start in range(0, part.num_rows, ROWS_AT_ONCE):
        yield part.slice(start, ROWS_AT_ONCE)


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Prototypes from all rows with a known language outside fold 0 of 5. Each
    slice sends one sum per language it holds; Spark adds these up."""

    def run(profiles, part):
        sums: dict = {}
        for rows in _rows(part):
            vectors, _ = profiles.vectors(rows.column("c1").to_pylist())
            langs = np.array(rows.column("c0").to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "total"])

    known = docs.where((fold("doc_id", 5) != 0) & F.col("lang").isNotNull())
    sums = map_documents(known, ["lang", "text"], run, "lang string, total array<double>", letter_profiles)
    total = (sums.select("lang", F.posexplode("total").alias("at", "x"))
             .groupBy("lang", "at").agg(F.sum("x").alias("x"))
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "x"))).alias("total")))
    rows = sorted((r.lang, [p.x for p in r.total]) for r in total.collect())  # one row per language
    return [r[0] for r in rows], np.array([r[1] for r in rows]).reshape(len(rows), DIMENSIONS)


def predict_language(docs: DataFrame, langs: list[str], prototypes: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score (cosine, 0 to 1) from the whole text alone.
    A text without any letter, a null text, or any text when no language was
    learnt gets ``und`` and score 0. Repeated rows each get a result; columns
    other than doc_id and text are not read."""
    unit = prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    shared = docs.sparkSession.sparkContext.broadcast((langs, unit.astype(np.float32)))

    def run(profiles, part):
        names, unit = shared.value
        found, scores = [], []
        for rows in _rows(part):
            vectors, lettered = profiles.vectors(rows.column("c1").to_pylist())
            cosine = vectors @ unit.T if names else np.zeros((rows.num_rows, 1))
            best = cosine.argmax(axis=1)
            known = lettered & bool(names)
            found += [names[b] if k else "und" for b, k in zip(best, known)]
            scores.append(np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0).astype(float))
        return pa.RecordBatch.from_arrays(
            [part.column("c0"), pa.array(found, pa.string()), pa.array(np.concatenate(scores))],
            ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_documents(docs, ["doc_id", "text"], run, f"doc_id {kind}, lang_pred string, score double",
                         letter_profiles)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from those outside fold 0 of 5."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return predict_language(docs, *fit_languages(docs)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
