import os
import shutil

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_on_odd_rows(spark, data_root, tmp_path):
    """Repeated rows, nulls and an added column pass through every stage."""
    for table in ("documents", "labels", "benchmark"):
        shutil.copy(os.path.join(data_root, "sf0.01", f"{table}.parquet"), tmp_path / f"{table}.parquet")
    docs = spark.read.parquet(str(tmp_path / "documents.parquet")).withColumn("kept", F.lit(False))
    first = docs.limit(5)
    docs = docs.union(first).union(first.withColumn("text", F.lit(None).cast("string")))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != "encode":
            assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        before, docs = docs.count(), spark.read.parquet(str(tmp_path / name))
        assert 0.5 * before < docs.count() <= before
    assert docs.columns == ["doc_id", "ids", "decoded"]
    assert docs.count() == docs.select("doc_id").distinct().count()


def test_empty_table(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, os.path.join(data_root, "sf0.001")).count() == 0
