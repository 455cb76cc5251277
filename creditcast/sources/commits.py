"""Write-once table parts with commit markers.

A part is written to a new attempt folder and then recorded by a marker under
``_commits``; readers read only recorded parts. A part that is already
recorded is not written again, so replaying a step (a streaming micro-batch,
a re-run job) never counts rows twice, and an attempt that died before its
marker is simply never read. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _commits(table: str) -> str:
    return f"{table.rstrip('/')}/_commits"


def _marked(spark: SparkSession, markers: str) -> dict[str, str]:
    try:
        rows = spark.read.schema("part STRING, path STRING").json(markers).collect()
    except AnalysisException:
        return {}
    return {r["part"]: r["path"] for r in rows}


def committed_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Part name -> folder of its committed attempt."""
    return _marked(spark, _commits(table))


def commit_part(spark: SparkSession, table: str, part: str, path: str) -> None:
    """Record that the folder ``path`` holds ``part`` of ``table``."""
    marker = spark.createDataFrame([(part, path)], "part STRING, path STRING").coalesce(1)
    marker.write.mode("errorifexists").json(f"{_commits(table)}/{part}-{uuid.uuid4().hex}")


def write_part(df: DataFrame, table: str, part: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as part ``part`` of ``table`` unless that part is committed; return its folder."""
    spark = df.sparkSession
    done = _marked(spark, f"{_commits(table)}/{part}-*")  # this part's marker only, however many others there are
    if part in done:
        return done[part]
    path = f"{table.rstrip('/')}/{part}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit_part(spark, table, part, path)
    return path


def read_parts(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All committed parts of ``table`` as one DataFrame."""
    paths = sorted(committed_parts(spark, table).values())
    reader = spark.read.schema(schema) if schema else spark.read
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed part in {table}")
        return spark.createDataFrame([], schema)
    return reader.parquet(*paths)


def latest_part(spark: SparkSession, table: str) -> str | None:
    """Folder of the committed part with the greatest name (parts named so that
    later ones sort last), or None."""
    done = committed_parts(spark, table)
    return done[max(done)] if done else None
