"""Clean a corpus in stages: drop poor texts, exact copies, near copies and documents
that hold benchmark passages, then encode what is left.

    python corpus_pipeline.py <folder with the tables> <output folder>

Each stage takes (spark, docs, folder) and gives a DataFrame, which is written as
Parquet and read again as the next stage's docs. All but the last keep the columns of
``documents``. Rows with a null doc_id are never dropped as copies of others or for
benchmark passages; rows that share a doc_id are judged together.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import bpe, decontaminate, exact, near, quality
from eventide.session import build_session, checkpoint_dir
from eventide.sources.tables import table_path


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``rejected``. The ids go through a
    table, so that Spark knows their size when it picks the join."""
    path = f"{checkpoint_dir(docs.sparkSession)}/rejected-{uuid.uuid4().hex}"
    rejected.select("doc_id").distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep texts that are probably sound, by a grader learnt from the labels."""
    model = quality.learn_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return without(docs, quality.grade_texts(docs, model).where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep the one with the largest doc_id, and one row of repeated rows."""
    copies = exact.exact_duplicates(docs).where("not kept and doc_id is not null")
    return without(docs, copies).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without(docs, near.near_duplicates(docs).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without(docs, decontaminate.contaminated(docs, spark.read.parquet(table_path(folder, "benchmark"))))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and the text they decode to."""
    return bpe.encode_texts(docs, bpe.tokenizer_json())


STAGES = [
    ("quality", drop_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        path = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
