"""Target encoding and reproducible noise."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def target_encode(
    train: DataFrame,
    col: str,
    target: str,
    min_samples_leaf: int = 1,
    smoothing: float = 1.0,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Smoothed mean of ``target`` per value of ``col`` (Micci-Barreca, 2001).

    For a value seen n times with mean m: w = 1 / (1 + exp(-(n - min_samples_leaf) / smoothing))
    and {col}_mean = prior * (1 - w) + m * w, prior being the overall training
    mean. Values listed in ``categories`` but absent from training get the prior.
    Returns (col, n_rows, {col}_mean).
    """
    prior = train.agg(F.avg(target).alias("prior"))
    stats = train.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(target).alias("m"))
    if categories is not None:
        stats = categories.select(col).distinct().join(stats, col, "left")
    w = 1.0 / (1.0 + F.exp(-(F.coalesce("n_rows", F.lit(0)) - min_samples_leaf) / float(smoothing)))
    # The prior is one row; it is attached by a join on a constant key.
    joined = stats.withColumn("_one", F.lit(1)).join(F.broadcast(prior.withColumn("_one", F.lit(1))), "_one")
    return joined.select(
        col,
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(F.col("m").isNull(), F.col("prior"))
        .otherwise(F.col("prior") * (1 - w) + F.col("m") * w)
        .alias(f"{col}_mean"),
    )


def _unit_uniform(*cols, seed: int, salt: int) -> Column:
    """A value in (0, 1) derived from the key columns and the seed."""
    h = F.xxhash64(*cols, F.lit(seed), F.lit(salt))
    # 53 random bits scaled into (0, 1), never 0.
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + 0.5) / float(2**53)


def key_normal(*cols, seed: int = 42) -> Column:
    """A standard normal value derived from the key columns (Box-Muller), the
    same on every run and whatever the partitioning."""
    u1 = _unit_uniform(*cols, seed=seed, salt=1)
    u2 = _unit_uniform(*cols, seed=seed, salt=2)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def add_noise(df: DataFrame, col: str, level: float, keys: list[str], seed: int = 42) -> DataFrame:
    """{col}_noisy = col * (1 + level * z) with key-derived standard normal z."""
    return df.withColumn("noise", key_normal(*keys, seed=seed)).withColumn(
        f"{col}_noisy", F.col(col) * (1.0 + level * F.col("noise"))
    )
