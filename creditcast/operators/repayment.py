"""Interest-free instalment schedules.

A loan of amount A in n monthly instalments taken in month L owes A / n in
each of the n months after L; ``lmp_pay`` is what falls due in a month and
``lmp_reste`` the principal still outstanding at its end. Each loan expands
to at most one row per remaining observed month with ``explode(sequence())``,
a narrow operation; the monthly sums then aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.functions import months_from
from creditcast.operators.events import parsed_loans


def instalment_schedule(loans: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """One row per qualifying loan and month from the loan month up to the
    earlier of L + n months and the last observed month.

    A loan qualifies with a parsed time in the observed months, a non-null
    amount and at least one instalment.
    """
    ev = parsed_loans(loans, cfg).where(F.col("loan_amount").isNotNull() & (F.col("plannum") >= 1))
    horizon = months_from(F.col("month"), F.lit(cfg.last_month))
    k = F.explode(F.sequence(F.lit(0), F.least(F.col("plannum"), horizon))).alias("k")
    rows = ev.select(
        "uid", F.col("month").alias("loan_month"), "plannum", "loan_amount", k
    )
    a, n, kk = F.col("loan_amount"), F.col("plannum"), F.col("k")
    share = a / n
    return rows.select(
        "uid",
        "loan_month",
        F.add_months("loan_month", kk).alias("month"),
        kk.cast("int").alias("k"),
        "plannum",
        "loan_amount",
        F.when((kk >= 1) & (kk <= n), share).otherwise(F.lit(0.0)).alias("lmp_pay"),
        F.when(kk == 0, a).when(kk < n, (n - kk) * share).otherwise(F.lit(0.0)).alias("lmp_reste"),
    )


def monthly_repayments(loans: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """(uid, month) -> instalments due and principal outstanding, summed over loans."""
    return instalment_schedule(loans, cfg).groupBy("uid", "month").agg(
        F.sum("lmp_pay").alias("lmp_pay"), F.sum("lmp_reste").alias("lmp_reste")
    )


def repayment_table(loans: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """One row per distinct uid of ``loans``: {m}_lmp_pay and {m}_lmp_reste per month number.

    Every uid in the loans table appears, zeros where nothing is owed. A single
    conditional aggregation builds the wide row, no join.
    """
    sched = instalment_schedule(loans, cfg).select("uid", "month", "lmp_pay", "lmp_reste")
    everyone = loans.select(
        "uid",
        F.lit(None).cast("date").alias("month"),
        F.lit(0.0).alias("lmp_pay"),
        F.lit(0.0).alias("lmp_reste"),
    )
    rows = sched.unionByName(everyone)
    aggs = []
    for m in cfg.months():
        hit = F.col("month") == F.lit(m)
        for c in ("lmp_pay", "lmp_reste"):
            aggs.append(F.coalesce(F.sum(F.when(hit, F.col(c))), F.lit(0.0)).alias(f"{m.month}_{c}"))
    return rows.groupBy("uid").agg(*aggs)
