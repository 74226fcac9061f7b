"""Held-out accuracy of the learnt models, and their results for odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import language, quality, toxicity
from eventide.llm.batches import fold


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


ODD = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "12 !!", 0), (None, "and the of", 0), (5, "and the of", 0), (5, "and the of", 0)]


def odd_rows(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score int")


def test_languages(spark, folder):
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, folder).where("held_out").join(lang, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_profiles_are_sums_of_bound_letters():
    def signs(letter):
        return np.unpackbits(language.letter_vectors(np.array([letter])).view(np.uint8)).astype(int) * 2 - 1

    def profile(text):
        total = np.zeros(language.DIMENSIONS)
        for word in text.lower().split():
            codes = [0, *map(ord, word), 0]
            for a, b, c in zip(codes, codes[1:], codes[2:]):
                total += np.roll(signs(a), 128) * np.roll(signs(b), 64) * signs(c)
        return total / np.linalg.norm(total)

    # Made-up texts: repeated words, other scripts, and more different trigrams than fit in one step.
    long = "".join(chr(0x4E00 + i * 7 % 20_000) for i in range(9_000))
    texts = ["The cat the cat", "éa ka", "ka éa ka", "слово", long]
    found, lettered = language.letter_profiles().vectors([*texts, "12 !", None])
    assert lettered.tolist() == [True] * 5 + [False] * 2
    assert np.allclose(found[:5], [profile(t) for t in texts], atol=1e-5)


def test_scripts_are_told_apart(spark):
    # Made-up languages that differ only in letters beyond ASCII.
    words = {"x1": "é", "x2": "k", "x3": "中", "x4": "国"}
    docs = spark.createDataFrame([(i, f"a{c}b {c}o" * 3, lang) for i in range(40) for lang, c in words.items()],
                                 "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, f"o{c} a{c}b") for i, c in enumerate(words.values())], "doc_id long, text string")
    found = language.predict_language(asked, *language.fit_languages(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == list(words)


def test_toxicity(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in held.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.7 and rates[0] < 0.01


def test_quality(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 5) == 0)
    held = quality.document_quality(spark, folder).join(labels, "doc_id")
    right = held.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.98


def test_odd_rows(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet").limit(400) for t in ("documents", "labels"))
    langs = language.predict_language(odd_rows(spark), *language.fit_languages(docs)).collect()
    assert [r.lang_pred for r in langs][:4] == ["und"] * 4 and len(langs) == len(ODD)
    toxic = toxicity.score_toxicity(odd_rows(spark), toxicity.fit_toxicity(docs, labels)).collect()
    assert len(toxic) == len(ODD) and all(0 <= r.score <= 1 for r in toxic)
    grades = quality.grade_texts(odd_rows(spark), quality.learn_quality(docs, labels)).collect()
    assert [r.kept for r in grades][:3] == [False] * 3 and len(grades) == len(ODD)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert language.predict_language(odd_rows(spark), *language.fit_languages(docs)).first().lang_pred == "und"
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == 0
    assert quality.grade_texts(docs, quality.learn_quality(docs, labels)).count() == 0
