"""Per-user history over the dense panel: running totals, period totals,
limit flags and the next-month label.

Every window here is ``partitionBy("uid")``, so all of them share one shuffle
of the panel; each partition holds one user's few months. The panel must be
dense (every user in every month) for "earlier months" to mean earlier rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.operators.panel import MEASURES



def by_user():
    return Window.partitionBy("uid")


def by_user_month():
    return Window.partitionBy("uid").orderBy("month")


def earlier_months():
    return by_user_month().rowsBetween(Window.unboundedPreceding, -1)


def months_so_far():
    return by_user_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def prior_totals(panel: DataFrame, measures=MEASURES) -> DataFrame:
    """{x}_cum: sum of x over strictly earlier months, 0 in the first month."""
    return panel.withColumns(
        {f"{x}_cum": F.coalesce(F.sum(x).over(earlier_months()), F.lit(0)).cast(panel.schema[x].dataType) for x in measures}
    )


def backfill_values(measures, cfg: CreditConfig = DEFAULT) -> dict[str, Column]:
    """First month's history = mean of the first, third and fourth months' values.

    The donor months skip the second month, which is the first month's label
    month, and reach into later months; the original features do this.
    """
    months = cfg.months()
    donors = [months[i] for i in (0, 2, 3) if i < len(months)]
    first = F.col("month") == F.lit(months[0])
    out = {}
    for x in measures:
        donor_mean = F.sum(F.when(F.col("month").isin(donors), F.col(x))).over(by_user()) / len(donors)
        out[f"{x}_cum"] = F.when(first, donor_mean).otherwise(F.col(f"{x}_cum").cast("double"))
    return out


def first_month_backfill(panel_with_cum: DataFrame, measures=MEASURES, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Replace the (empty) first-month {x}_cum with the donor-month average; DOUBLE."""
    return panel_with_cum.withColumns(backfill_values(measures, cfg))


PERIOD_TOTALS = {
    "consume_counts_sum": "consume_count",
    "consume_amounts_sum": "consume_amount",
    "click_counts_sum": "click_count",
}


def period_totals(panel: DataFrame) -> DataFrame:
    """Whole-period purchase and click totals of the user, on every month."""
    return panel.withColumns({name: F.sum(x).over(by_user()) for name, x in PERIOD_TOTALS.items()})


def limit_flags(panel: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """limit_get_promoted (borrowed more than the limit this month),
    limit_get_promoted_ever (in this or any earlier month) and
    ever_first_month (the first month's flag on every row, the original rule)."""
    flag = F.when(F.col("loan_amount") > F.coalesce("limit", F.lit(0.0)), 1).otherwise(0)
    first = F.lit(cfg.months()[0])
    return panel.withColumn("limit_get_promoted", flag.cast("int")).withColumns(
        {
            "limit_get_promoted_ever": F.max("limit_get_promoted").over(months_so_far()).cast("int"),
            "ever_first_month": F.coalesce(
                F.max(F.when(F.col("month") == first, F.col("limit_get_promoted"))).over(by_user()), F.lit(0)
            ).cast("int"),
        }
    )


def next_month_target(panel: DataFrame) -> DataFrame:
    """target = next month's loan_amount; NULL in the last month."""
    return panel.withColumn("target", F.lead("loan_amount").over(by_user_month()))
