"""Parse raw event rows: times, months, weekdays and decoded amounts.

A string range filter on the raw time column is added in front of the parse
when only window months are wanted. It is implied by the parse (a valid time
of a window month always lies in that text range), and unlike the parse it
reaches the Parquet reader, which skips row groups outside the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.functions import decode_amount, event_month, parse_event_time, weekday


def _window_text_filter(col: str, cfg: CreditConfig):
    c = F.col(col)
    return (c >= F.lit(cfg.first_month.isoformat())) & (c < F.lit(cfg.window_end.isoformat()))


def _in_window(cfg: CreditConfig):
    m = F.col("month")
    return (m >= F.lit(cfg.first_month)) & (m <= F.lit(cfg.last_month))


def parsed_loans(loans: DataFrame, cfg: CreditConfig = DEFAULT, window: bool = True) -> DataFrame:
    """uid, loan_time (TIMESTAMP_NTZ), month, day_of_week, loan_amount (decoded), plannum.

    With ``window`` only loans with a parsed time inside the observed months
    remain; without it every row remains, unparsable times giving NULLs.
    """
    src = loans.where(_window_text_filter("loan_time", cfg)) if window else loans
    ts = parse_event_time("loan_time")
    out = src.select(
        "uid",
        ts.alias("loan_time"),
        event_month(ts).alias("month"),
        weekday(ts).alias("day_of_week"),
        decode_amount("loan_amount", cfg.amount_base, cfg.amount_offset).alias("loan_amount"),
        "plannum",
    )
    return out.where(_in_window(cfg)) if window else out


def purchase_net(purchases: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Adds ``net`` = decoded price * qty - decoded discount, 0 if any operand is NULL."""
    gross = decode_amount("price", cfg.amount_base, cfg.amount_offset) * F.col("qty")
    net = gross - decode_amount("discount", cfg.amount_base, cfg.amount_offset)
    return purchases.withColumn("net", F.coalesce(net, F.lit(0.0)))


def parsed_purchases(purchases: DataFrame, cfg: CreditConfig = DEFAULT, window: bool = True) -> DataFrame:
    """uid, buy_time, month, cate_id, qty, net for purchases with a parsed time."""
    src = purchases.where(_window_text_filter("buy_time", cfg)) if window else purchases
    ts = parse_event_time("buy_time")
    out = purchase_net(src, cfg).select(
        "uid", ts.alias("buy_time"), event_month(ts).alias("month"), "cate_id", "qty", "net"
    )
    return out.where(_in_window(cfg)) if window else out.where(F.col("month").isNotNull())


def parsed_clicks(click_log: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """uid, click_time, month, pid, param for clicks in the observed months."""
    ts = parse_event_time("click_time")
    return (
        click_log.where(_window_text_filter("click_time", cfg))
        .select("uid", ts.alias("click_time"), event_month(ts).alias("month"), "pid", "param")
        .where(_in_window(cfg))
    )


def borrowers(loans: DataFrame) -> DataFrame:
    """Distinct uids with at least one loan whose time parses, in any month."""
    return loans.where(parse_event_time("loan_time").isNotNull()).select("uid").distinct()
