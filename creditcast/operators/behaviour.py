"""Behaviour tables: what users bought, which pages they clicked and on which
weekdays they borrowed, per user-month.

These feed the component (SVD) blocks. All aggregate map-side first, so the
scripted heavy clicker becomes a handful of rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.operators.events import parsed_clicks, parsed_loans, parsed_purchases
from creditcast.operators.panel import month_spine


def category_quantities(purchases: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """(uid, month, cate_id) -> summed qty; untrimmed, NULL categories dropped."""
    ev = parsed_purchases(purchases, cfg).where(F.col("cate_id").isNotNull())
    return ev.groupBy("uid", "month", "cate_id").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty")
    )


def category_breadth(users: DataFrame, purchases: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """users x months -> cat_counts, the categories with positive summed qty."""
    breadth = category_quantities(purchases, cfg).groupBy("uid", "month").agg(
        F.count_if(F.col("qty") > 0).alias("cat_counts")
    )
    spine = month_spine(users.select("uid"), cfg)
    return spine.join(breadth, ["uid", "month"], "left").select(
        "uid", "month", F.coalesce("cat_counts", F.lit(0)).cast("int").alias("cat_counts")
    )


def click_page_counts(click_log: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """(uid, month, pid, param) -> clicks; rows missing pid or param dropped."""
    ev = parsed_clicks(click_log, cfg).where(F.col("pid").isNotNull() & F.col("param").isNotNull())
    return ev.groupBy("uid", "month", "pid", "param").agg(F.count(F.lit(1)).alias("click_count"))


WEEKDAYS = range(7)


def weekday_loan_profile(users: DataFrame, loans: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """users x months -> dow_{d}_loan_amount and dow_{d}_loan_count, Monday = 0.

    A conditional aggregation (the pivot written out) keeps the 14 columns
    fixed whatever weekdays occur in the data.
    """
    ev = parsed_loans(loans, cfg)
    amount = F.coalesce("loan_amount", F.lit(0.0))
    aggs = [F.sum(F.when(F.col("day_of_week") == d, amount)).alias(f"dow_{d}_loan_amount") for d in WEEKDAYS]
    aggs += [F.count_if(F.col("day_of_week") == d).alias(f"dow_{d}_loan_count") for d in WEEKDAYS]
    prof = ev.groupBy("uid", "month").agg(*aggs)
    spine = month_spine(users.select("uid"), cfg)
    cols = [F.coalesce(f"dow_{d}_loan_amount", F.lit(0.0)).alias(f"dow_{d}_loan_amount") for d in WEEKDAYS]
    cols += [F.coalesce(f"dow_{d}_loan_count", F.lit(0)).cast("bigint").alias(f"dow_{d}_loan_count") for d in WEEKDAYS]
    return spine.join(prof, ["uid", "month"], "left").select("uid", "month", *cols)


def click_item_vocabulary(click_log: DataFrame) -> DataFrame:
    """Every distinct pid crossed with every distinct param, with a stable index.

    The two value sets are small (their size is the page and parameter
    domain, not the number of rows), so they are gathered into two sorted
    arrays in one aggregate and the product is generated from them; the index
    is arithmetic on array positions, with no global window.
    """
    sets = click_log.agg(
        F.array_sort(F.collect_set("pid")).alias("pids"),
        F.array_sort(F.collect_set("param")).alias("params"),
    )
    grid = sets.select(
        F.posexplode("pids").alias("pi", "pid"), "params"
    ).select("pi", "pid", F.size("params").alias("n_params"), F.posexplode("params").alias("ri", "param"))
    seen = (
        click_log.where(F.col("pid").isNotNull() & F.col("param").isNotNull())
        .select("pid", "param")
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    return grid.join(seen, ["pid", "param"], "left").select(
        "pid",
        "param",
        F.concat_ws("_", F.col("pid").cast("string"), F.col("param").cast("string")).alias("item"),
        (F.col("pi") * F.col("n_params") + F.col("ri")).cast("int").alias("item_index"),
        F.coalesce("seen", F.lit(False)).alias("seen"),
    )


def loan_term_frequencies(loans: DataFrame) -> DataFrame:
    """How often each plannum occurs among all loan rows (NULL is its own value)."""
    return loans.groupBy("plannum").agg(F.count(F.lit(1)).alias("loan_count")).orderBy(
        F.desc("loan_count"), "plannum"
    )
