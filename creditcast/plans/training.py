"""The user-month training and scoring table.

Order matters and follows the original feature build: the reported total
replaces the last month's loans first (so it changes the previous month's
label and the last month's flags), the first-month backfill precedes the
ratios and cohorts, and every cohort statistic is taken per month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.operators.cohorts import (
    COHORT_MEASURES,
    COHORTS,
    TRAINING_COHORTS,
    add_cohort_columns,
    cohort_feature_columns,
)
from creditcast.operators.history import (
    PERIOD_TOTALS,
    backfill_values,
    limit_flags,
    next_month_target,
    period_totals,
    prior_totals,
)
from creditcast.operators.panel import MEASURES, activity_panel
from creditcast.operators.ratios import RATIOS, ratio_features
from creditcast.operators.repayment import monthly_repayments
from creditcast.sources.tables import Sources
from creditcast.sources.workspace import materialize

USER_COLUMNS = ["uid", "age", "sex", "active_date", "limit"]
ACTIVATION_COLUMNS = ["active_month", "active_year", "active_day_of_week"]
MONTHLY_COLUMNS = [
    "consume_amount",
    "consume_count",
    "loan_amount",
    "loan_count",
    "plannum",
    "pln",
    "loan_amount_median",
    "plannum_median",
    "click_count",
]
REPAYMENT_COLUMNS = ["lmp_pay", "lmp_reste"]
FLAG_COLUMNS = ["limit_get_promoted", "limit_get_promoted_ever"]
CUM_COLUMNS = [f"{x}_cum" for x in MEASURES]


def history_panel(
    src: Sources, cfg: CreditConfig = DEFAULT, ever_mode: str = "running", look_ahead: bool = True
) -> DataFrame:
    """Panel with repayments, running totals (first month backfilled), flags,
    tenure, period totals, label and ratios: every non-cohort feature.

    With ``look_ahead=False`` the first month's running totals stay 0 instead
    of borrowing later months' values, so no feature depends on a later month.
    """
    panel = activity_panel(src, cfg, with_loan_stats=True)
    pay = monthly_repayments(src.loans, cfg)
    panel = panel.join(pay, ["uid", "month"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0.0)) for c in REPAYMENT_COLUMNS}
    )
    panel = prior_totals(panel)
    if look_ahead:
        panel = panel.withColumns(backfill_values(MEASURES, cfg))
    else:
        panel = panel.withColumns({f"{x}_cum": F.col(f"{x}_cum").cast("double") for x in MEASURES})
    panel = limit_flags(panel, cfg)
    if ever_mode == "first_month":
        panel = panel.withColumn("limit_get_promoted_ever", F.col("ever_first_month"))
    panel = period_totals(panel)
    panel = next_month_target(panel)
    return ratio_features(panel)


TRAINING_COLUMNS = (
    USER_COLUMNS
    + ACTIVATION_COLUMNS
    + MONTHLY_COLUMNS
    + REPAYMENT_COLUMNS
    + FLAG_COLUMNS
    + CUM_COLUMNS
    + ["actived_months"]
    + list(PERIOD_TOTALS)
    + ["target"]
    + list(RATIOS)
    + cohort_feature_columns()
    + ["month"]
)


def add_cohorts(panel: DataFrame, cohorts=TRAINING_COHORTS, to: DataFrame | None = None) -> DataFrame:
    """Adds the columns of several cohort kinds.

    All cohort kinds' statistics come from one pass over ``panel`` (not from
    the result of a previous join); materialise ``panel`` first. With ``to``,
    the columns are added to these rows made from ``panel``.
    """
    kinds = {name: COHORTS[name][0] for name in cohorts}
    tags = {name: COHORTS[name][1] for name in cohorts}
    return add_cohort_columns(panel, kinds, tags, COHORT_MEASURES, to)


def training_table(
    src: Sources, cfg: CreditConfig = DEFAULT, ever_mode: str = "running", look_ahead: bool = True,
    beside: Callable[[DataFrame], list[DataFrame]] | None = None,
) -> DataFrame:
    """All user-months (training months and the scored month) with 184 feature,
    label and key columns plus ``month``. ``target`` is in decoded units and
    NULL in the scored month.

    ``beside`` makes tables by uid and month from the panel; their columns come last.
    They are joined before the cohorts' many columns, so that these are never shuffled.
    """
    base = materialize(history_panel(src, cfg, ever_mode, look_ahead))
    rows, added = base, []
    for table in beside(base) if beside else []:
        rows = rows.join(table, ["uid", "month"], "left")
        added += [c for c in table.columns if c not in ("uid", "month")]
    return add_cohorts(base, to=rows).select(*TRAINING_COLUMNS, *added)
