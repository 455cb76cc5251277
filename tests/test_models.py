"""Fold models on planted signal, and laws of the prediction jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditcast.operators.encoding import add_noise


def test_noise_is_key_derived(spark):
    df = spark.createDataFrame([(i, 10.0) for i in range(2000)], "uid BIGINT, x DOUBLE")
    a = {r["uid"]: r["x_noisy"] for r in add_noise(df, "x", 0.1, ["uid"], 42).collect()}
    b = {r["uid"]: r["x_noisy"] for r in add_noise(df.repartition(7).orderBy(F.rand(3)), "x", 0.1, ["uid"], 42).collect()}
    c = {r["uid"]: r["x_noisy"] for r in add_noise(df, "x", 0.1, ["uid"], 7).collect()}
    assert a == b and a != c
    z = (np.array(list(a.values())) / 10.0 - 1.0) / 0.1
    assert abs(z.mean()) < 0.1 and abs(z.std() - 1.0) < 0.1


def test_export_round_trip(spark, sf0001):
    from creditcast import jobs

    got = jobs.export_model_submissions(spark, sf0001)
    want = jobs.clip_negative_predictions(spark, sf0001)
    stored = jobs.read_table(spark, sf0001, "model_scores").where("month = DATE '2016-11-01'").select("model", "uid", "target")
    key = lambda df: sorted((r["model"], r["uid"], r["target"]) for r in df.collect())
    assert key(got) == key(stored)
    assert want.where(F.col("target") < 0).count() == 0
