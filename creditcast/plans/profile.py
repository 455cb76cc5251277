"""Wide per-user profiles: one row per user, one column per month and measure.

The long (uid, month) aggregates are turned wide with a conditional
aggregation per user (a pivot over the known months), which needs no list of
months from the data and aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.functions import event_month, parse_event_time
from creditcast.operators.events import parsed_clicks, parsed_loans
from creditcast.operators.panel import kept_purchase_events, loan_overrides, user_attributes
from creditcast.sources.tables import Sources

def pivot_months(long: DataFrame, measures: dict[str, str], cfg: CreditConfig = DEFAULT) -> DataFrame:
    """(uid, month, measures...) -> uid, {m}_{measure}; 0 for a user's empty months."""
    aggs = []
    for m in cfg.months():
        hit = F.col("month") == F.lit(m)
        for x, typ in measures.items():
            zero = F.lit(0.0) if typ == "double" else F.lit(0)
            col = F.coalesce(F.max(F.when(hit, F.col(x))), zero)
            aggs.append((col.cast(typ) if typ != "double" else col.cast("double")).alias(f"{m.month}_{x}"))
    return long.groupBy("uid").agg(*aggs)


def user_profile(src: Sources, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """One row per known user with monthly purchase, loan and click measures.

    A user with no counted event in a source has NULLs for all of that
    source's columns; other empty months are 0. The last month's loan amount
    is the reported total for users who borrowed at some point.
    """
    buys = kept_purchase_events(src.purchases, cfg).groupBy("uid", "month").agg(
        F.sum("net").alias("consume_amount"), F.count(F.lit(1)).alias("consume_count")
    )
    ev = parsed_loans(src.loans, cfg)
    amount = F.coalesce("loan_amount", F.lit(0.0))
    loans = ev.groupBy("uid", "month").agg(
        F.sum(amount).alias("loan_amount"),
        F.count(F.lit(1)).alias("loan_count"),
        F.coalesce(F.sum("plannum"), F.lit(0)).alias("plannum"),
        F.mode("plannum", deterministic=True).alias("pln"),
        F.median(amount).alias("loan_amount_median"),
        F.median("plannum").alias("plannum_median"),
    )
    clicks = parsed_clicks(src.click_log, cfg).groupBy("uid", "month").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    wide_buys = pivot_months(buys, {"consume_amount": "double", "consume_count": "bigint"}, cfg)
    wide_loans = pivot_months(
        loans,
        {
            "loan_amount": "double",
            "loan_count": "bigint",
            "plannum": "bigint",
            "pln": "int",
            "loan_amount_median": "double",
            "plannum_median": "double",
        },
        cfg,
    )
    wide_clicks = pivot_months(clicks, {"click_count": "bigint"}, cfg)
    over = loan_overrides(src.loans, src.loan_totals, cfg).select("uid", "reported")
    last = f"{cfg.totals_month.month}_loan_amount"
    out = (
        user_attributes(src.users, cfg)
        .join(wide_buys, "uid", "left")
        .join(wide_loans, "uid", "left")
        .join(wide_clicks, "uid", "left")
        .join(over, "uid", "left")
        .withColumn(last, F.coalesce("reported", last))
    )
    cols = ["uid", "age", "sex", "active_date", "limit"]
    for m in cfg.months():
        for x in (
            "consume_amount",
            "consume_count",
            "loan_amount",
            "loan_count",
            "plannum",
            "pln",
            "loan_amount_median",
            "plannum_median",
            "click_count",
        ):
            cols.append(f"{m.month}_{x}")
    return out.select(*cols)


def conditional_month_totals(loans: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Per distinct uid of ``loans``: loan_{m} and loan_count_{m} for each month,
    with amounts decoded as base^x (no offset), as the alternative profile does.

    Rows whose time does not parse add nothing but still give their uid a row.
    """
    ts = parse_event_time("loan_time")
    amount = F.coalesce(F.pow(F.lit(cfg.amount_base), F.col("loan_amount")), F.lit(0.0))
    df = loans.select("uid", event_month(ts).alias("month"), amount.alias("amount"))
    sums, counts = [], []
    for m in cfg.months():
        hit = F.col("month") == F.lit(m)
        sums.append(F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0.0)).alias(f"loan_{m.month}"))
        counts.append(F.count_if(hit).cast("bigint").alias(f"loan_count_{m.month}"))
    return df.groupBy("uid").agg(*sums, *counts)


def funnel_profile(src: Sources, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """The original alternative profile: conditional monthly totals per source,
    then ``users LEFT JOIN (purchases LEFT JOIN (clicks LEFT JOIN loans))``.

    Its rules are kept as they were: price, loan amounts and the limit decode
    as base^x without the offset (the discount keeps it), nothing is trimmed,
    and a user without purchases loses their click and loan columns, as one
    without clicks loses the loan columns.
    """
    base = F.lit(cfg.amount_base)
    months = cfg.months()

    def monthly(df, time_col, value, name, count_name):
        ts = parse_event_time(time_col)
        d = df.select("uid", event_month(ts).alias("month"), value.alias("v"))
        aggs = []
        for m in months:
            hit = F.col("month") == F.lit(m)
            if name:
                aggs.append(F.coalesce(F.sum(F.when(hit, F.col("v"))), F.lit(0.0)).alias(f"{name}_{m.month}"))
            aggs.append(F.count_if(hit).cast("bigint").alias(f"{count_name}_{m.month}"))
        return d.groupBy("uid").agg(*aggs)

    consume = F.pow(base, "price") * F.col("qty") - (F.pow(base, "discount") - F.lit(cfg.amount_offset))
    buys = monthly(src.purchases, "buy_time", consume, "consume", "consume_count")
    clicks = monthly(src.click_log, "click_time", F.lit(1), None, "click_count")
    loans = monthly(src.loans, "loan_time", F.pow(base, "loan_amount"), "loan", "loan_count")
    users = src.users.select("uid", "age", "sex", "active_date", F.pow(base, "limit").alias("limit"))
    inner = buys.join(clicks.join(loans, "uid", "left"), "uid", "left")
    return users.join(inner, "uid", "left")


PROFILE_MEASURES = [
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


def month_snapshots(wide: DataFrame, static: list[str], measures: list[str], cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Wide {m}_{measure} columns back to one row per user and month.

    Each wide row becomes one row per month through ``inline`` of an array of
    structs: a narrow operation, no shuffle.
    """
    structs = [
        F.struct(F.lit(m).alias("month"), *[F.col(f"`{m.month}_{x}`").alias(x) for x in measures])
        for m in cfg.months()
    ]
    return wide.select(*static, F.inline(F.array(*structs))).select("uid", "month", *[c for c in static if c != "uid"], *measures)
