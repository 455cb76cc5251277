"""Boosted fits on planted signal, in one block and in several, and the backtest's laws."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditcast import jobs
from creditcast.sources.workspace import work_root


def made_up(n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    return x, 2.0 * (x[:, 0] > 0) + np.abs(x[:, 1]) + rng.normal(scale=0.1, size=n)


@pytest.fixture(scope="module")
def planted(spark):
    x, y = made_up(900, 5)
    rows = [
        (i, date(2016, 8, 1), i % 3 if i < 800 else 3, float(t) if i < 800 else None, float(a), float(b), None, float(d))
        for i, ((a, b, c, d), t) in enumerate(zip(x, y))
    ]
    return spark.createDataFrame(rows, "uid long, month date, part int, label double, a double, b double, c double, d double")


def test_backtest_beats_chance_in_every_month(spark, sf001):
    tested = jobs.backtest_forecast(spark, sf001)
    users = jobs.read_table(spark, sf001, "users").count()
    for r in tested.groupBy("month").agg(F.count("predict").alias("n"), F.corr("predict", "real").alias("corr")).collect():
        assert r["n"] == users and r["corr"] > 0.1


def test_boosted_forecasts_beat_the_training_mean(spark, sf001):
    for forecast in (jobs.forecast_gbt_cv, jobs.forecast_early_stopped_boost, jobs.forecast_random_forest_cv):
        assert forecast(spark, sf001).where("target IS NOT NULL").count() == jobs.read_table(spark, sf001, "users").count()
    root = work_root(spark)
    for job in ("gbt_cv", "early_stopped_boost", "random_forest_cv"):
        scores = spark.read.parquet(f"{root}/{job}/*/cv_rmse").first()
        assert scores["cv_rmse"] < scores["mean_predictor_rmse"]
