"""The user-month panel over longer runs of months."""

from datetime import date

from pyspark.sql import functions as F

from creditcast import jobs
from creditcast.operators.panel import PANEL_COLUMNS


def test_months_keep_their_values_in_any_range_across_a_year_boundary(spark, sf0001):
    whole = jobs.user_month_panel_range(spark, sf0001).select(*PANEL_COLUMNS)
    part = jobs.user_month_panel_range(spark, sf0001, date(2016, 11, 1), date(2017, 2, 1)).select(*PANEL_COLUMNS)
    users = spark.read.parquet(f"{sf0001}/users.parquet").count()
    assert whole.count() == 13 * users and part.count() == 4 * users
    inside = whole.where(F.col("month").between(date(2016, 11, 1), date(2017, 2, 1)))
    rounded = [F.round(c, 6).alias(c) if c in ("consume_amount", "loan_amount") else F.col(c) for c in PANEL_COLUMNS]
    assert inside.select(*rounded).exceptAll(part.select(*rounded)).count() == 0
    assert whole.where("month >= '2017-01-01' AND click_count > 0").count() > 0


def test_click_counts_of_both_deliveries(spark, sf0001):
    whole = jobs.user_month_panel_range(spark, sf0001)
    months = whole.groupBy("month").agg(F.sum("click_count").alias("n")).collect()
    raw = spark.read.parquet(f"{sf0001}/click_log.parquet").unionByName(spark.read.parquet(f"{sf0001}/later_clicks.parquet"))
    users = spark.read.parquet(f"{sf0001}/users.parquet").select("uid")
    dated = raw.join(users, "uid", "left_semi").where(F.col("click_time").rlike(r"^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$"))
    day = F.try_to_timestamp(F.substring("click_time", 1, 10), F.lit("yyyy-MM-dd"))
    expected = {r["m"]: r["count"] for r in dated.groupBy(F.trunc(day, "month").alias("m")).count().collect()}
    assert {r["month"]: r["n"] for r in months} == {r["month"]: expected.get(r["month"], 0) for r in months}
