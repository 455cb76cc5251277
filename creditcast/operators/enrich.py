"""Loans with their borrower's attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.operators.events import parsed_loans
from creditcast.operators.panel import user_attributes


def enrich_loans(loans: DataFrame, users: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Every loan row with age, sex, active_date, decoded limit and
    loan_day_active, the calendar days from activation to the loan.

    Loans of unknown users stay, with NULL user columns. A user holding many
    loans is split across tasks by AQE's skew-join handling.
    """
    ev = parsed_loans(loans, cfg, window=False)
    joined = ev.join(user_attributes(users, cfg), "uid", "left")
    return joined.select(
        "uid",
        "loan_time",
        "month",
        "loan_amount",
        "plannum",
        "age",
        "sex",
        "active_date",
        "limit",
        F.datediff(F.to_date("loan_time"), F.col("active_date")).cast("int").alias("loan_day_active"),
    )


def user_loan_history(loans: DataFrame, uid: int, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """All loan rows of one user, parsed and decoded, bad times kept as NULL.

    The uid filter reaches the Parquet reader as a pushed filter.
    """
    ev = parsed_loans(loans.where(F.col("uid") == F.lit(uid)), cfg, window=False)
    return ev.select("uid", "loan_time", "month", "loan_amount", "plannum")
