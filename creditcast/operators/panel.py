"""The dense user-month panel.

One row for every known user in every observed month, active or not. Event
aggregates are computed per (uid, month) first and joined to the spine
afterwards, so raw events are never shuffled by user and a heavy user never
lands whole in one task. Events of unknown users drop out at the left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.functions import decode_amount, months_from, weekday
from creditcast.operators.events import borrowers, parsed_clicks, parsed_loans, parsed_purchases
from creditcast.operators.monthly import loan_sums, purchase_sums
from creditcast.operators.trim import keep_between, outlier_cut
from creditcast.sources.tables import Sources

MEASURES = (
    "consume_amount",
    "consume_count",
    "loan_amount",
    "loan_count",
    "plannum",
    "click_count",
)


def user_attributes(users: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """uid, age, sex, active_date and the decoded credit limit."""
    return users.select(
        "uid",
        "age",
        "sex",
        "active_date",
        decode_amount("limit", cfg.amount_base, cfg.amount_offset).alias("limit"),
    )


def month_spine(users: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """users x months: a narrow explode, no shuffle."""
    months = F.array(*[F.lit(m) for m in cfg.months()])
    return users.withColumn("month", F.explode(months))


def reported_totals(loan_totals: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """uid -> largest non-null decoded reported total, whatever its month."""
    return (
        loan_totals.where(F.col("loan_sum").isNotNull())
        .groupBy("uid")
        .agg(F.max(decode_amount("loan_sum", cfg.amount_base, cfg.amount_offset)).alias("reported"))
    )


def loan_overrides(loans: DataFrame, loan_totals: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """(uid, month = totals month, reported) for users with a parsed loan in any month.

    Totals of users who never borrowed are ignored.
    """
    return (
        reported_totals(loan_totals, cfg)
        .join(borrowers(loans), "uid", "left_semi")
        .select("uid", F.lit(cfg.totals_month).alias("month"), "reported")
    )


STAT_COLUMNS = ["loan_amount_median", "plannum_median", "pln"]


def reconciled_loan_sums(
    loans: DataFrame, loan_totals: DataFrame, cfg: CreditConfig = DEFAULT, with_stats: bool = False
) -> DataFrame:
    """Monthly loan sums with the reported total replacing the totals month's amount.

    A borrower with a reported total but no loan in that month gains a row.
    With ``with_stats`` the medians and the most frequent term come from the
    same aggregate (they are not affected by the reported total).
    """
    ev = parsed_loans(loans, cfg)
    if with_stats:
        amount = F.coalesce("loan_amount", F.lit(0.0))
        sums = ev.groupBy("uid", "month").agg(
            F.sum(amount).alias("loan_amount"),
            F.count(F.lit(1)).alias("loan_count"),
            F.coalesce(F.sum("plannum"), F.lit(0)).cast("bigint").alias("plannum"),
            F.median(amount).alias("loan_amount_median"),
            F.median("plannum").cast("double").alias("plannum_median"),
            F.mode("plannum", deterministic=True).alias("pln"),
        )
    else:
        sums = loan_sums(ev)
    over = loan_overrides(loans, loan_totals, cfg)
    extra = STAT_COLUMNS if with_stats else []
    return sums.join(over, ["uid", "month"], "full").select(
        "uid",
        "month",
        F.coalesce("reported", "loan_amount", F.lit(0.0)).alias("loan_amount"),
        F.coalesce("loan_count", F.lit(0)).cast("bigint").alias("loan_count"),
        F.coalesce("plannum", F.lit(0)).cast("bigint").alias("plannum"),
        *extra,
    )


def kept_purchase_events(purchases: DataFrame, cfg: CreditConfig = DEFAULT, exact: bool = True) -> DataFrame:
    """Window purchases with 0 < net < cut; the cut sees every purchase row."""
    cut = outlier_cut(purchases, cfg, exact)
    return keep_between(parsed_purchases(purchases, cfg), "net", cut)


def activation_calendar(df: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """active_month, active_year (counted from the base year), active_day_of_week
    (Monday = 0) and actived_months up to the row's month; NULL without a date."""
    return df.withColumns(
        {
            "active_month": F.month("active_date"),
            "active_year": (F.year("active_date") - cfg.activation_base_year).cast("int"),
            "active_day_of_week": weekday("active_date").cast("int"),
            "actived_months": months_from("active_date", "month"),
        }
    )


def activity_panel(
    src: Sources,
    cfg: CreditConfig = DEFAULT,
    with_loan_stats: bool = False,
    exact_cut: bool = True,
) -> DataFrame:
    """users x months with purchase, loan and click measures, zero-filled.

    Null age, sex and limit become 0 (so they form a cohort of their own);
    active_date stays as it is. With ``with_loan_stats`` the loan medians and
    the most frequent term are added, 0 where there were no loans.
    """
    loans = reconciled_loan_sums(src.loans, src.loan_totals, cfg, with_stats=with_loan_stats)
    buys = purchase_sums(kept_purchase_events(src.purchases, cfg, exact_cut))
    clicks = parsed_clicks(src.click_log, cfg).groupBy("uid", "month").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    spine = month_spine(user_attributes(src.users, cfg), cfg)
    panel = (
        spine.join(buys, ["uid", "month"], "left")
        .join(loans, ["uid", "month"], "left")
        .join(clicks, ["uid", "month"], "left")
    )
    fills = {
        "age": F.coalesce("age", F.lit(0)),
        "sex": F.coalesce("sex", F.lit(0)),
        "limit": F.coalesce("limit", F.lit(0.0)),
        "consume_amount": F.coalesce("consume_amount", F.lit(0.0)),
        "consume_count": F.coalesce("consume_count", F.lit(0)).cast("bigint"),
        "loan_amount": F.coalesce("loan_amount", F.lit(0.0)),
        "loan_count": F.coalesce("loan_count", F.lit(0)).cast("bigint"),
        "plannum": F.coalesce("plannum", F.lit(0)).cast("bigint"),
        "click_count": F.coalesce("click_count", F.lit(0)).cast("bigint"),
    }
    if with_loan_stats:
        fills.update(
            {
                "loan_amount_median": F.coalesce("loan_amount_median", F.lit(0.0)),
                "plannum_median": F.coalesce("plannum_median", F.lit(0.0)),
                "pln": F.coalesce("pln", F.lit(0)).cast("int"),
            }
        )
    return activation_calendar(panel.withColumns(fills), cfg)


PANEL_COLUMNS = [
    "uid",
    "month",
    "age",
    "sex",
    "limit",
    "consume_amount",
    "consume_count",
    "loan_amount",
    "loan_count",
    "plannum",
    "click_count",
    "active_month",
    "active_year",
    "active_day_of_week",
    "actived_months",
]


def loan_panel(src: Sources, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """users x months with the reconciled loan_amount, loan_count, plannum and
    the decoded limit (NULL limit as 0); only users, loans and totals are read."""
    loans = reconciled_loan_sums(src.loans, src.loan_totals, cfg)
    spine = month_spine(user_attributes(src.users, cfg), cfg)
    return spine.join(loans, ["uid", "month"], "left").withColumns(
        {
            "age": F.coalesce("age", F.lit(0)),
            "sex": F.coalesce("sex", F.lit(0)),
            "limit": F.coalesce("limit", F.lit(0.0)),
            "loan_amount": F.coalesce("loan_amount", F.lit(0.0)),
            "loan_count": F.coalesce("loan_count", F.lit(0)).cast("bigint"),
            "plannum": F.coalesce("plannum", F.lit(0)).cast("bigint"),
        }
    )


def reconciled_last_month(src: Sources, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Per known user: the summed totals-month loans, the amount after applying
    the reported total, and whether the reported total was applied."""
    ev = parsed_loans(src.loans, cfg).where(F.col("month") == F.lit(cfg.totals_month))
    summed = ev.groupBy("uid").agg(F.sum(F.coalesce("loan_amount", F.lit(0.0))).alias("summed"))
    over = loan_overrides(src.loans, src.loan_totals, cfg).select("uid", "reported")
    return (
        src.users.select("uid")
        .join(summed, "uid", "left")
        .join(over, "uid", "left")
        .select(
            "uid",
            F.coalesce("summed", F.lit(0.0)).alias("summed"),
            F.coalesce("reported", "summed", F.lit(0.0)).alias("loan_amount"),
            F.col("reported").isNotNull().alias("overridden"),
        )
    )
