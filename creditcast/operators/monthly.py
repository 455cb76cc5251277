"""Per user-month aggregates of each event source.

All aggregates group by (uid, month). Sums, counts, medians and the mode are
computed with partial (map-side) aggregation, so a user holding a large share
of the rows collapses to a few rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.operators.events import parsed_clicks, parsed_loans


def loan_sums(loan_events: DataFrame) -> DataFrame:
    """loan_amount (null as 0), loan_count, plannum (sum of non-null terms)."""
    return loan_events.groupBy("uid", "month").agg(
        F.sum(F.coalesce("loan_amount", F.lit(0.0))).alias("loan_amount"),
        F.count(F.lit(1)).alias("loan_count"),
        F.coalesce(F.sum("plannum"), F.lit(0)).cast("bigint").alias("plannum"),
    )


def monthly_loan_stats(loans: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Per borrower and month: sums and count, medians and the most frequent term.

    ``pln`` is the most frequent non-null plannum, the smallest on ties.
    """
    ev = parsed_loans(loans, cfg)
    amount = F.coalesce("loan_amount", F.lit(0.0))
    return ev.groupBy("uid", "month").agg(
        F.sum(amount).alias("loan_amount"),
        F.count(F.lit(1)).alias("loan_count"),
        F.coalesce(F.sum("plannum"), F.lit(0)).cast("bigint").alias("plannum"),
        F.median(amount).alias("loan_amount_median"),
        F.median("plannum").cast("double").alias("plannum_median"),
        F.mode("plannum", deterministic=True).alias("pln"),
    )


def monthly_click_counts(click_log: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Clicks per user and month; rows with NULL pid or param still count."""
    return parsed_clicks(click_log, cfg).groupBy("uid", "month").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def purchase_sums(kept_purchases: DataFrame) -> DataFrame:
    """consume_amount / consume_count over purchases that survived the trim."""
    return kept_purchases.groupBy("uid", "month").agg(
        F.sum("net").alias("consume_amount"), F.count(F.lit(1)).alias("consume_count")
    )
