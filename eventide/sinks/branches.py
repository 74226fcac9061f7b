"""Main output and side outputs as separate folders.

A job that routes rows to branches tags each row; the branches are written
in one pass, partitioned by the tag, so ``<target>/<tag_col>=<value>`` holds
each branch and a rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_branches(df: DataFrame, tag_col: str, target: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").partitionBy(tag_col).format(fmt).save(target)


def write_outputs(outputs: dict[str, DataFrame], target: str, fmt: str = "parquet") -> None:
    """Several differently shaped outputs, one folder each under ``target``."""
    for name, frame in outputs.items():
        frame.write.mode("overwrite").format(fmt).save(f"{target}/{name}")
