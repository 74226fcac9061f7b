"""Finding test passages in training documents with spaced seeds.

A seed hashes the words at the marked positions of a mask and ignores those between,
so a substituted word does not hide a passage. Seeds at every position of the documents
are joined with those of the benchmark; each hit fixes an alignment, along which the
words are then counted that both texts share. Everything is a DataFrame expression.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.session import checkpoint_dir
from eventide.sources.tables import table_path

MASKS = ((0, 1, 2, 4, 5), (0, 1, 4, 6))
LEAST_WORDS = 12
LEAST_SHARE = 0.8


def word_hashes(text: Column) -> Column:
    """A hash for each word of a lower-cased text, split at ASCII white space."""
    space = " \t\n\x0b\f\r"
    return F.transform(F.split(F.btrim(F.lower(text), F.lit(space)), f"[{space}]+"), lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, key: str, masks: tuple) -> DataFrame:
    """(key, position, seed) for every mask at every position where it fits."""
    words = F.col("words")

    def of(mask):
        last = F.size(words) - 1 - mask[-1]
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(F.lit(mask[-1]), *[F.get(words, i + k) for k in mask]))

    return texts.select(key, F.explode(F.array(*[of(m) for m in masks])).alias("row")).select(
        key, F.posexplode("row").alias("position", "seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS,
                 least_share: float = LEAST_SHARE, masks: tuple = MASKS) -> DataFrame:
    """(doc_id, item_id, shared_words, item_words) for each document that holds a passage
    of a benchmark item.

    A passage counts when, along one alignment, ``least_words`` words of the item or
    ``least_share`` of all its words stand in the document at their places. Items and
    documents shorter than the masks, null texts and rows without an id give no row; rows
    with the same id count as one. Other columns are not read. Spark broadcasts the
    benchmark's seeds while they are small and shuffles both sides otherwise."""
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select("doc_id", word_hashes(F.col("text")).alias("words"))
    items = benchmark.where("item_id is not null").select("item_id", word_hashes(F.col("text")).alias("words"))
    tests = seeds(items, "item_id", masks).withColumnRenamed("position", "item_position")
    hits = seeds(texts, "doc_id", masks).join(tests, "seed").select(
        "doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift")).distinct()
    # As a table the hits have a known size, by which Spark picks the next join. All shifts
    # of a document and an item share a row, so the text is there once however many they are.
    path = f"{checkpoint_dir(spark)}/seed-hits-{uuid.uuid4().hex}"
    hits.groupBy("doc_id", "item_id").agg(F.collect_list("shift").alias("shifts")).write.parquet(path)
    aligned = (texts.join(spark.read.parquet(path), "doc_id")
               .join(items.withColumnRenamed("words", "item"), "item_id"))

    def shared(shift):
        same = F.transform("item", lambda w, i: F.coalesce((w == F.get("words", i + shift)).cast("int"), F.lit(0)))
        return F.aggregate(same, F.lit(0), lambda a, b: a + b)

    found = aligned.select("doc_id", "item_id", F.array_max(F.transform("shifts", shared)).alias("shared_words"),
                           F.size("item").alias("item_words"))
    return (found.where((F.col("shared_words") >= least_words) | (F.col("shared_words") >= least_share * F.col("item_words")))
            .groupBy("doc_id", "item_id").agg(F.max("shared_words").alias("shared_words"),
                                              F.max("item_words").alias("item_words")))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return contaminated(spark.read.parquet(table_path(folder, "documents")),
                        spark.read.parquet(table_path(folder, "benchmark")))
