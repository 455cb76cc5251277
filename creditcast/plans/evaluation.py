"""Scoring stored model predictions against what users actually borrowed.

Predictions live in a long table (model, uid, month, fold, target) on the
log5(x + 1) scale. The truth for a feature month M is the user's borrowing in
the month after M, the reported total standing in for the totals month,
encoded the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.functions import log_target
from creditcast.operators.history import next_month_target
from creditcast.operators.panel import loan_panel
from creditcast.sources.tables import Sources


def encoded_truth(src: Sources, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """(uid, month) for known users and training months -> real = log5(next month + 1)."""
    panel = next_month_target(loan_panel(src, cfg))
    return panel.where(F.col("month").isin(cfg.training_months)).select(
        "uid", "month", log_target("target", cfg.amount_base).alias("real")
    )


def out_of_fold(scores: DataFrame, src: Sources, cfg: CreditConfig = DEFAULT, keep_null: bool = False) -> DataFrame:
    """Out-of-fold prediction rows of known users with their truth attached."""
    rows = scores.where(F.col("month").isin(cfg.training_months) & F.col("fold").isNotNull())
    if not keep_null:
        rows = rows.where(F.col("target").isNotNull())
    return rows.join(encoded_truth(src, cfg), ["uid", "month"], "inner")


def fold_rmse(oof: DataFrame, prediction: str = "target") -> DataFrame:
    """(model, fold) -> rows and RMSE."""
    err = F.col(prediction) - F.col("real")
    return oof.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def cv_rmse(oof: DataFrame, prediction: str = "target") -> DataFrame:
    """model -> n_rows, n_folds and the unweighted mean of the fold RMSEs."""
    return fold_rmse(oof, prediction).groupBy("model").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("rmse").alias("cv_rmse"),
    )


def zero_small(col: str, threshold: float):
    """Keep predictions above ``threshold``, else 0."""
    return F.when(F.col(col) > threshold, F.col(col)).otherwise(F.lit(0.0))


def thresholded_cv_rmse(oof: DataFrame, threshold: float) -> DataFrame:
    scored = oof.withColumn("kept", zero_small("target", threshold))
    return cv_rmse(scored, "kept").select(
        "model", F.lit(float(threshold)).alias("threshold"), "cv_rmse"
    )


def absolute_errors(oof: DataFrame) -> DataFrame:
    return oof.select(
        "model",
        "uid",
        "month",
        "fold",
        F.col("target").alias("predict"),
        "real",
        F.abs(F.col("target") - F.col("real")).alias("mae"),
    )


def histograms(long: DataFrame, group_cols: list[str], value: str = "value", bins: int = 10) -> DataFrame:
    """Equal-width histograms per group, empty bins included.

    Bin b covers [lo + (b-1)w, lo + bw), the last bin closed; a group whose
    values are all equal gets one bin. Group bounds form a small table (one
    row per group); bins are generated from it, so no global scan of bins.
    """
    bounds = long.groupBy(*group_cols).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = long.join(bounds, group_cols, "inner").withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col(value) - F.col("lo")) / width) + 1, F.lit(bins))
        ).cast("int"),
    )
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("row_count"))
    n_bins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    grid = bounds.select(
        *group_cols, "lo", "hi", F.explode(F.sequence(F.lit(1), n_bins)).alias("bin")
    ).select(
        *group_cols,
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_high"),
    )
    return grid.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols, "bin", "bin_low", "bin_high", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def prediction_histograms(oof: DataFrame, bins: int = 10) -> DataFrame:
    """Per model: histograms of predictions, true values and absolute errors."""
    long = oof.select(
        "model",
        F.explode(
            F.array(
                F.struct(F.lit("predict").alias("quantity"), F.col("target").alias("value")),
                F.struct(F.lit("real").alias("quantity"), F.col("real").alias("value")),
                F.struct(F.lit("error").alias("quantity"), F.abs(F.col("target") - F.col("real")).alias("value")),
            )
        ).alias("q"),
    ).select("model", "q.quantity", "q.value")
    return histograms(long, ["model", "quantity"], "value", bins)
