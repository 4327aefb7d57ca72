"""Staging: write an intermediate result once and read it back.

A job that reads one intermediate several times (per-file facts, bucket
counts, the lines themselves) would otherwise recompute its whole lineage
for each use and grow a plan that takes long to analyse.  Staging writes the
intermediate as Parquet into a fresh folder under the shared checkpoint
folder: the lineage is cut, a lost executor only costs a re-read, and later
reads still get column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kassaflow.session import new_work_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the written table."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
