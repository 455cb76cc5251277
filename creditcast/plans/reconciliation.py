"""What borrowers owed by the instalment schedule against what the lender booked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.functions import decode_amount
from creditcast.operators.events import parsed_loans

#: Instalments are rounded to cents, so sums may differ by less than this.
TOLERANCE = 0.5


def reconcile_repayments(loans: DataFrame, repayments: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Per borrower and month after the first: instalments ``due``, repaid in time (``paid``)
    and ``late``, and whether they are ``matched``, ``short`` or ``over``.

    Loans without an amount or a term of at least one month owe nothing. Repayments with
    another status or without a month do not count. Both sides are stacked and added up
    together, so one that the other lacks keeps its row.
    """
    last = F.lit(cfg.last_month)
    terms = parsed_loans(loans, cfg).where("loan_amount IS NOT NULL AND plannum >= 1").where(F.col("month") < last)
    due_months = F.sequence(F.add_months("month", 1), F.least(F.add_months("month", F.col("plannum")), last), F.expr("INTERVAL 1 MONTH"))
    nothing = F.lit(0.0)
    due = terms.select(
        "uid", F.explode(due_months).alias("month"), (F.col("loan_amount") / F.col("plannum")).alias("due"),
        nothing.alias("paid"), nothing.alias("late"),
    )
    status = F.lower(F.btrim("status", F.lit(" \t\r\n")))
    month = F.when(F.col("due_month").rlike(r"^\d{4}-\d{2}\z"), F.concat("due_month", F.lit("-01")).try_cast("date"))
    amount = F.coalesce(decode_amount("amount", cfg.amount_base, cfg.amount_offset), nothing)
    booked = repayments.where(status.isin("paid", "late")).select(
        "uid", month.alias("month"), nothing.alias("due"),
        F.when(status == "paid", amount).otherwise(nothing).alias("paid"),
        F.when(status == "late", amount).otherwise(nothing).alias("late"),
    ).where((F.col("month") > F.lit(cfg.first_month)) & (F.col("month") <= last))
    sums = due.unionByName(booked).groupBy("uid", "month").agg(*[F.sum(c).alias(c) for c in ("due", "paid", "late")])
    gap = F.col("paid") + F.col("late") - F.col("due")
    outcome = F.when(F.abs(gap) < TOLERANCE, "matched").when(gap < 0, "short").otherwise("over")
    return sums.withColumn("outcome", outcome)
