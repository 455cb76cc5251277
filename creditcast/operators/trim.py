"""Purchase outlier trim.

The cut is one quantile of the net amount over *all* purchase rows (repeats,
unknown users and unparsable times included); rows are kept when
0 < net < cut, both bounds strict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.operators.events import purchase_net
from creditcast.operators.quantiles import approx_quantile, exact_quantile


def outlier_cut(purchases: DataFrame, cfg: CreditConfig = DEFAULT, exact: bool = True) -> float | None:
    """The 99.9th percentile (by default) of net over every purchase row."""
    net = purchase_net(purchases, cfg).select("net")
    if exact:
        return exact_quantile(net, "net", cfg.outlier_quantile)
    return approx_quantile(net, "net", cfg.outlier_quantile)


def keep_between(df: DataFrame, col: str, cut: float | None) -> DataFrame:
    """Rows with 0 < col < cut; nothing is kept when there is no cut."""
    if cut is None:
        return df.where(F.lit(False))
    return df.where((F.col(col) > 0) & (F.col(col) < F.lit(cut)))


def trim_purchases(purchases: DataFrame, cfg: CreditConfig = DEFAULT, exact: bool = True) -> DataFrame:
    """Kept purchase rows: uid, buy_time (raw text), cate_id, consume_amount, cut."""
    cut = outlier_cut(purchases, cfg, exact)
    kept = keep_between(purchase_net(purchases, cfg), "net", cut)
    return kept.select(
        "uid",
        "buy_time",
        "cate_id",
        F.col("net").alias("consume_amount"),
        F.lit(cut).cast("double").alias("cut"),
    )
