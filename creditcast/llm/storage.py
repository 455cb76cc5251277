"""Intermediate tables in the shared work folder.

A stored table cuts the lineage of what follows: a lost executor costs the
tasks that it ran, never the stages before the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditcast.sources.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
