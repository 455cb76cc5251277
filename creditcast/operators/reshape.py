"""Small table utilities used around the feature jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT


def fill_missing(df: DataFrame, cols: list[str], value: float = 0) -> DataFrame:
    """NULLs in ``cols`` become ``value``; columns absent from ``df`` are added with it."""
    present = set(df.columns)
    return df.withColumns(
        {c: (F.coalesce(F.col(f"`{c}`"), F.lit(value)) if c in present else F.lit(value)) for c in cols}
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (NULL is a value), most frequent first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), col)


def sort_by_target(df: DataFrame) -> DataFrame:
    """Ascending target, ties by uid and month (a range-partitioned global sort)."""
    return df.orderBy(F.col("target").asc_nulls_last(), "uid", "month")


def stack_snapshots(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def train_score_split(df: DataFrame, cfg: CreditConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(training months, scored month) of a user-month table."""
    last = F.col("month") == F.lit(cfg.last_month)
    return df.where(~last), df.where(last)
