"""Hand-computed cases for single operators, including dirty rows."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditcast.functions import decode_amount, log_target, parse_event_time, weekday
from creditcast.operators.cohorts import cohort_deviation
from creditcast.operators.encoding import target_encode
from creditcast.operators.monthly import monthly_loan_stats
from creditcast.operators.quantiles import exact_quantile
from creditcast.operators.ranking import _join_ranks, average_rank_desc, rank_columns
from creditcast.operators.trim import keep_between
from creditcast.plans.ensemble import _mic_from_counts, blend, clip_negative, mic_matrix
from creditcast.plans.evaluation import cv_rmse, histograms, zero_small
from tests.helpers import sources


def test_decode_and_log_target_invert(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,)], "x DOUBLE")
    got = [round(r[0], 9) for r in df.select(decode_amount("x")).collect()]
    assert got == [0.0, 4.0, 124.0]
    df = spark.createDataFrame([(-3.0,), (0.0,), (4.0,), (124.0,)], "x DOUBLE")
    got = [round(r[0], 9) for r in df.select(log_target("x")).collect()]
    assert got == [0.0, 0.0, 1.0, 3.0]


def test_parse_event_time_accepts_two_layouts_only(spark):
    # Made-up time strings for the test, including deliberately broken ones.
    rows = ["2016-08-01", "2016-08-01 10:11:12", "bad", "2016-13-01", "0000-00-00 00:00:00", "2016-8-1", None, "NULL",
            "2016-08-01 10:11:12 trailing junk"]
    df = spark.createDataFrame([(r,) for r in rows], "t STRING")
    got = df.select(parse_event_time("t").alias("ts")).select(F.trunc("ts", "month"), weekday("ts")).collect()
    assert got[0][0] == date(2016, 8, 1) and got[0][1] == 0
    assert got[1][0] == date(2016, 8, 1)
    assert all(r[0] is None for r in got[2:])


@pytest.mark.parametrize(
    "values,expected",
    [([-5.0, 0.0, 10.0, 20.0, 1000.0], 996.08), ([7.0, 7.0, 7.0], 7.0), ([1.0], 1.0)],
)
def test_exact_quantile_interpolates_linearly(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v DOUBLE")
    assert exact_quantile(df, "v", 0.999) == pytest.approx(expected)


def test_exact_quantile_on_many_distinct_values_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(5, 2, 60_000), np.zeros(5_000), np.full(3_000, 42.0)])
    df = spark.createDataFrame([(float(v),) for v in values], "v DOUBLE").repartition(7)
    for q in (0.999, 0.5, 0.0, 1.0):
        assert exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(values, q)), rel=1e-12)


def test_trim_is_strict_on_both_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [-5.0, 0.0, 10.0, 20.0, 1000.0]], "v DOUBLE")
    kept = sorted(r[0] for r in keep_between(df, "v", 996.08).collect())
    assert kept == [10.0, 20.0]
    same = spark.createDataFrame([(7.0,)] * 3, "v DOUBLE")
    assert keep_between(same, "v", exact_quantile(same, "v", 0.999)).count() == 0


def test_most_frequent_term_breaks_ties_to_smallest(spark):
    # Made-up loans for the test, with a NULL amount and an unparsable time.
    src = sources(
        spark,
        loans=[(1, "2016-08-0%d 10:00:00" % (i + 1), 100.0, n) for i, n in enumerate([6, 3, 6, 3, 12])]
        + [(1, "2016-08-09", None, None), (1, "unknown", 5.0, 1)],
    )
    row = monthly_loan_stats(src.loans).collect()[0]
    assert row["pln"] == 3
    assert row["loan_count"] == 6 and row["plannum"] == 30
    assert row["loan_amount"] == pytest.approx(500.0)
    assert row["plannum_median"] == 6.0
    assert row["loan_amount_median"] == pytest.approx(100.0)


def test_cohort_deviation_guards_zero_mean_and_median(spark):
    # Made-up cohort values for the test; uid 6 has a NULL cohort key.
    df = spark.createDataFrame(
        [(1, date(2016, 8, 1), 1, 0.0), (2, date(2016, 8, 1), 1, 0.0), (3, date(2016, 8, 1), 1, 30.0),
         (4, date(2016, 8, 1), 2, 0.0), (5, date(2016, 8, 1), 2, 0.0), (6, date(2016, 8, 1), None, 3.0)],
        "uid INT, month DATE, g INT, x DOUBLE",
    )
    got = {r["uid"]: r for r in cohort_deviation(df, ["g"], "", ["x"]).collect()}
    assert got[1]["avg_x"] == 10 and got[1]["median_x"] == 0
    assert [got[u]["dev_x"] for u in (1, 2, 3)] == [-1, -1, 2]
    assert [got[u]["dev_median_x"] for u in (1, 2, 3)] == [0, 0, 0]
    assert got[4]["dev_x"] is None and got[4]["dev_median_x"] == 0
    assert got[6]["avg_x"] == 3.0 and got[6]["dev_x"] == 0.0


def test_average_ranks_descending_with_ties(spark):
    vals = [5.0, 0.0, 0.0, 0.0, 9.0, 5.0]
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate(vals)], "uid INT, m INT, x DOUBLE")
    ranks = {r["x"]: r["rank"] for r in average_rank_desc(df, ["m"], "x").collect()}
    assert [ranks[v] for v in vals] == [2.5, 5, 5, 5, 1, 2.5]


def test_ranks_are_exact_across_many_buckets(spark):
    from creditcast.config import CreditConfig

    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, 3000).astype(float)
    df = spark.createDataFrame([(i, 1, float(v)) for i, v in enumerate(vals)], "uid INT, m INT, x DOUBLE")
    small = CreditConfig(rank_buckets=37)
    got = {r["uid"]: r["x_rank"] for r in rank_columns(df, ["uid", "m"], "m", ["x"], small).collect()}
    expected = [float((vals > v).sum()) + ((vals == v).sum() + 1) / 2 for v in vals]
    assert all(abs(got[i] - expected[i]) < 1e-9 for i in range(len(vals)))


def test_target_encoding_worked_example(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 10.0)], "k STRING, y DOUBLE")
    cats = spark.createDataFrame([("a",), ("b",), ("c",)], "k STRING")
    got = {r["k"]: r["k_mean"] for r in target_encode(train, "k", "y", categories=cats).collect()}
    assert got["a"] == pytest.approx(2.238406, abs=1e-6)
    assert got["b"] == pytest.approx(7.0)
    assert got["c"] == pytest.approx(4.0)


def test_mean_of_fold_rmse_is_not_pooled(spark):
    oof = spark.createDataFrame(
        [("m", 0, 1.0, 0.0), ("m", 0, 1.0, 0.0), ("m", 1, 3.0, 0.0), ("m", 1, 3.0, 0.0)],
        "model STRING, fold INT, target DOUBLE, real DOUBLE",
    )
    assert cv_rmse(oof).first()["cv_rmse"] == pytest.approx(2.0)


def test_zero_small_predictions(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 5.0, 0.1]], "p DOUBLE")
    assert [r[0] for r in df.select(zero_small("p", 2.0)).collect()] == [0, 0, 3, 4, 5, 0]


def test_histogram_bins_and_last_bin_closed(spark):
    df = spark.createDataFrame([("g", 0.0), ("g", 5.0), ("g", 10.0), ("c", 2.0), ("c", 2.0)], "k STRING, value DOUBLE")
    rows = {(r["k"], r["bin"]): r["row_count"] for r in histograms(df, ["k"]).collect()}
    assert rows[("g", 1)] == 1 and rows[("g", 6)] == 1 and rows[("g", 10)] == 1
    assert sum(v for (k, _), v in rows.items() if k == "g") == 3 and len([1 for k, _ in rows if k == "g"]) == 10
    assert rows == {**{k: v for k, v in rows.items() if k[0] == "g"}, ("c", 1): 2}


def test_blend_and_clip(spark):
    preds = spark.createDataFrame(
        [("a", 1, 5.0), ("b", 1, 10.0), ("a", 2, 1.0), ("b", 2, -1.0), ("a", 3, 2.0), ("b", 3, None)],
        "model STRING, uid BIGINT, target DOUBLE",
    )
    got = {r["uid"]: r["target"] for r in blend(preds, {"a": 0.2, "b": 0.8}).collect()}
    assert got == {1: pytest.approx(9.0), 2: 0.0}
    clipped = [r["target"] for r in clip_negative(preds).orderBy("uid", "model").collect()]
    assert clipped == [5.0, 10.0, 1.0, 0.0, 2.0, None]


def test_mic_of_identical_and_constant_predictions(spark):
    rows = [("x", i, float(i)) for i in range(1024)] + [("y", i, float(i) ** 2) for i in range(1024)]
    rows += [("z", i, 1.0) for i in range(1024)]
    # Made-up noisy predictions for the test: related to x, far from identical.
    noise = np.random.default_rng(1).normal(size=1024) * 300
    rows += [("w", i, float(i + noise[i])) for i in range(1024)]
    got = {(r["model_a"], r["model_b"]): r["mic"] for r in mic_matrix(spark.createDataFrame(rows, "model STRING, uid BIGINT, target DOUBLE")).collect()}
    assert got[("x", "x")] == 1.0 and got[("z", "z")] == 0.0
    assert got[("x", "y")] == pytest.approx(1.0, abs=0.1)
    assert got[("x", "z")] == 0.0 and got[("x", "y")] == got[("y", "x")]
    assert 0.0 < got[("x", "w")] < 1.0 and got[("x", "w")] == got[("w", "x")]


def test_mic_of_independent_values_is_small():
    rng = np.random.default_rng(0)
    counts = rng.multinomial(4000, np.full(48 * 48, 1 / (48 * 48))).reshape(48, 48).astype(float)
    assert _mic_from_counts(counts, 4000, 0.6) < 0.2


def test_exact_group_medians_match_brute_force(spark):
    from creditcast.config import CreditConfig
    from creditcast.operators.ranking import exact_group_medians

    rng = np.random.default_rng(11)
    rows = []
    for uid in range(4000):
        g = 0 if uid % 3 else int(rng.integers(1, 6))  # group 0 holds two thirds of the rows
        g = None if uid % 97 == 0 else g
        rows.append((g, float(rng.integers(0, 40)), None if uid % 13 == 0 else float(rng.lognormal(3, 1))))
    df = spark.createDataFrame(rows, "g INT, a DOUBLE, b DOUBLE")
    for cfg in (CreditConfig(rank_buckets=16), CreditConfig()):
        got = {r["g"]: (r["median_a"], r["median_b"]) for r in exact_group_medians(df, ["g"], ["a", "b"], cfg).collect()}
        for g in {r[0] for r in rows}:
            a = [r[1] for r in rows if r[0] == g]
            b = [r[2] for r in rows if r[0] == g and r[2] is not None]
            assert got[g][0] == pytest.approx(float(np.median(a)))
            assert got[g][1] == pytest.approx(float(np.median(b)))


def test_reshape_utilities(spark):
    from creditcast.operators.reshape import fill_missing, stack_snapshots, train_score_split, value_counts

    a = spark.createDataFrame([(1, date(2016, 8, 1), None), (2, date(2016, 11, 1), 2.0)], "uid INT, month DATE, x DOUBLE")
    b = spark.createDataFrame([(3, date(2016, 9, 1), 5)], "uid INT, month DATE, y INT")
    filled = fill_missing(a, ["x", "z"]).collect()
    assert [r["x"] for r in filled] == [0.0, 2.0] and all(r["z"] == 0 for r in filled)
    both = stack_snapshots(a, b)
    assert both.count() == 3 and both.where("uid = 3").first()["x"] is None
    train, score = train_score_split(both)
    assert sorted(r["uid"] for r in train.collect()) == [1, 3] and [r["uid"] for r in score.collect()] == [2]
    counts = value_counts(spark.createDataFrame([(1,), (1,), (None,), (3,)], "p INT"), "p").collect()
    assert counts[0]["p"] == 1 and counts[0]["count"] == 2 and len(counts) == 3


def test_rows_that_share_a_value_are_ranked_in_many_tasks(spark):
    # Made-up users: most have 0, the others a value of their own.
    rows = spark.range(6000).selectExpr("id AS uid", "1 AS month", "greatest(id - 4000, 0) * 1.0D AS x").repartition(4)
    ranks = rank_columns(rows, ["uid", "month"], "month", ["x"])
    got = {r["uid"]: r["x_rank"] for r in ranks.collect()}
    assert got == {u: 6000.0 - u if u > 4000 else 4000.0 for u in range(6000)}

    stacked = rows.select("uid", "month", F.col("x").alias("value"))
    counts = stacked.groupBy("month", "value").agg(F.count("*").alias("n_ties"), F.first("value").alias("rank"))
    joined = _join_ranks(stacked, counts.withColumn("n_group", F.lit(6000)), ["month", "value"])
    assert joined.where("rank IS NULL").count() == 0
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        tasks = joined.where("value = 0").select("rank", F.spark_partition_id()).distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks == 4
