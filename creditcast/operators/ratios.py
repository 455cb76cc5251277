"""Per user-month ratio features; 0 wherever the denominator is 0."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditcast.functions import safe_ratio

# name -> (numerator, denominator)
RATIOS = {
    "lc_per_plannum": ("loan_count", "plannum"),
    "lm_per_loan": ("loan_amount", "loan_count"),
    "lm_per_plan": ("loan_amount", "plannum"),
    "cm_per_cc": ("consume_amount", "consume_count"),
    "lc_cum_per_plannum_cum": ("loan_count_cum", "plannum_cum"),
    "lm_cum_per_loan_cum": ("loan_amount_cum", "loan_count_cum"),
    "lm_cum_per_plan_cum": ("loan_amount_cum", "plannum_cum"),
    "cm_cum_per_cc_cum": ("consume_amount_cum", "consume_count_cum"),
}


def ratio_features(panel: DataFrame) -> DataFrame:
    return panel.withColumns({name: safe_ratio(n, d) for name, (n, d) in RATIOS.items()})
