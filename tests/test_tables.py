import pytest

from eventide.sources.tables import read_if_written


def test_only_a_missing_table_counts_as_unwritten(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    assert read_if_written(spark, str(tmp_path / "empty")) is None
    spark.range(3).write.parquet(str(tmp_path / "full"))
    assert read_if_written(spark, str(tmp_path / "full")).count() == 3
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not a table")  # made up for the test
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "bad")).count()
