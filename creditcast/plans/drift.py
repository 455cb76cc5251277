"""How far the scored month's activity has moved from the months that models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.operators.panel import MEASURES, activity_panel
from creditcast.operators.ranking import distribution_gap
from creditcast.sources.tables import Sources
from creditcast.sources.workspace import materialize

AMOUNTS = ("consume_amount", "loan_amount")


def drift_report(src: Sources, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Per measure: its means in the training months and the scored month, and ``drift``,
    the largest gap between the two cumulative distributions (0 if they agree, 1 if they
    do not overlap). Amounts are compared in cents, inactive users count with 0."""
    value = {m: F.round(m, 2) if m in AMOUNTS else F.col(m).cast("double") for m in MEASURES}
    items = [F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in value.items()]
    scored = F.col("month") == F.lit(cfg.last_month)
    rows = materialize(activity_panel(src, cfg).select(scored.alias("scored"), F.inline(F.array(*items))))
    means = rows.groupBy("measure").agg(
        F.avg(F.when(~F.col("scored"), F.col("value"))).alias("train_mean"),
        F.avg(F.when(F.col("scored"), F.col("value"))).alias("score_mean"),
    )
    gaps = distribution_gap(rows, "measure", "value", F.col("scored"), cfg)
    return means.join(gaps, "measure").select("measure", "train_mean", "score_mean", F.col("gap").alias("drift"))
