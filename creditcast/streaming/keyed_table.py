"""A keyed table maintained by a streaming aggregation.

A streaming ``groupBy`` in update mode emits, for every key touched by a
micro-batch, the key's new absolute values. ``foreachBatch`` writes those rows
as a write-once part named after the batch id; a batch replayed after a
failure finds its part committed and writes nothing, so with the query's
checkpoint (offsets, commits and aggregation state) every input row counts
exactly once. Reading the table takes, per key, the row of the latest batch;
``compact`` stores that view as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditcast.sources.commits import read_parts, write_part


def batch_part(batch_id: int) -> str:
    return f"batch={batch_id:020d}"


def upsert_batch(table: str):
    """A ``foreachBatch`` function recording the batch's changed keys."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, table, batch_part(batch_id))

    return write


def read_keyed(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current table: for every key, the values written by the latest batch."""
    rows = read_parts(spark, table)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table: str, keys: list[str], values: list[str], target: str) -> DataFrame:
    """Write the current view of ``table`` to the new folder ``target`` and return it."""
    read_keyed(spark, table, keys, values).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
