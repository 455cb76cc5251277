"""Named jobs: each reads the lender's tables under a folder and returns one
result table. ``root`` is the folder holding ``users.parquet``,
``loans.parquet`` and the other sources.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditcast.config import DEFAULT
from creditcast.operators import cohorts as co
from creditcast.operators.history import (
    backfill_values,
    limit_flags,
    next_month_target,
    period_totals,
    prior_totals,
)
from creditcast.operators.monthly import monthly_click_counts as _click_counts
from creditcast.operators.monthly import monthly_loan_stats as _loan_stats
from creditcast.operators.panel import (
    MEASURES,
    PANEL_COLUMNS,
    activity_panel,
    loan_panel,
    reconciled_last_month,
)
from creditcast.operators.ranking import rank_columns
from creditcast.operators.ratios import RATIOS
from creditcast.operators.repayment import instalment_schedule, repayment_table
from creditcast.operators.trim import trim_purchases
from creditcast.plans.training import history_panel, training_table
from creditcast.sources.store import store_run_table
from creditcast.sources.tables import read_all_deliveries, read_sources, read_table
from creditcast.sources.workspace import materialize

CFG = DEFAULT


# ---------------------------------------------------------------- monthly events


def monthly_loan_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per borrower and month: loan total, count, summed terms, medians, most frequent term."""
    return _loan_stats(read_table(spark, root, "loans"), CFG)


def monthly_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user and month, heavy scripted users included."""
    return _click_counts(read_table(spark, root, "click_log"), CFG)


def purchase_outlier_trim(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with 0 < net < exact 99.9th percentile of all nets."""
    return trim_purchases(read_table(spark, root, "purchases"), CFG, exact=True)


def purchase_outlier_trim_approx(spark: SparkSession, root: str) -> DataFrame:
    """As the exact trim, with a sketch-based cut for very large inputs."""
    return trim_purchases(read_table(spark, root, "purchases"), CFG, exact=False)


def reconciled_last_month_loans(spark: SparkSession, root: str) -> DataFrame:
    """Reported November totals over summed November loans, per known user."""
    return reconciled_last_month(read_sources(spark, root), CFG)


# ---------------------------------------------------------------- panel and history


def user_month_activity_panel(spark: SparkSession, root: str) -> DataFrame:
    """The dense, zero-filled user-month panel, stored partitioned by month."""
    panel = activity_panel(read_sources(spark, root), CFG).select(*PANEL_COLUMNS)
    return store_run_table(spark, panel, "user_month_activity_panel", ["month"])


def user_month_panel_range(
    spark: SparkSession, root: str, first_month: date = date(2016, 8, 1), last_month: date = date(2017, 8, 1)
) -> DataFrame:
    """The dense user-month panel for any run of months, from both deliveries of events.

    A month's values don't depend on the range: the purchase cut sees every
    purchase, and reported totals replace the loans of their own month only.
    """
    months = replace(CFG, first_month=first_month, last_month=last_month)
    panel = activity_panel(read_all_deliveries(spark, root), months).select(*PANEL_COLUMNS)
    return store_run_table(spark, panel, "user_month_panel_range", ["month"])


def next_month_borrowing_target(spark: SparkSession, root: str) -> DataFrame:
    """Borrowing, borrowing before, limit breach and next month's borrowing."""
    panel = loan_panel(read_sources(spark, root), CFG)
    panel = limit_flags(prior_totals(panel, ["loan_amount"]), CFG)
    return next_month_target(panel).select(
        "uid", "month", "loan_amount", "loan_amount_cum", "limit_get_promoted", "target"
    )


def limit_breach_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly limit breaches, ever-breached in running and first-month modes."""
    panel = limit_flags(loan_panel(read_sources(spark, root), CFG), CFG)
    return panel.select(
        "uid",
        "month",
        "loan_amount",
        "limit",
        "limit_get_promoted",
        "limit_get_promoted_ever",
        "ever_first_month",
    )


def prior_activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of each activity measure over strictly earlier months."""
    panel = prior_totals(activity_panel(read_sources(spark, root), CFG))
    return panel.select("uid", "month", *[f"{x}_cum" for x in _CUM_ORDER])


_CUM_ORDER = ["consume_count", "consume_amount", "loan_amount", "loan_count", "click_count", "plannum"]


def first_month_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Running totals with the first month's filled from the donor months."""
    panel = prior_totals(activity_panel(read_sources(spark, root), CFG))
    panel = panel.withColumns(backfill_values(MEASURES, CFG))
    return panel.select("uid", "month", *[F.col(f"{x}_cum").cast("double") for x in _CUM_ORDER])


def period_activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period purchase and click totals on each of the user's months."""
    panel = period_totals(activity_panel(read_sources(spark, root), CFG))
    return panel.select(
        "uid",
        "month",
        F.col("consume_counts_sum").cast("bigint"),
        "consume_amounts_sum",
        F.col("click_counts_sum").cast("bigint"),
    )


def _backfilled_panel(spark: SparkSession, root: str) -> DataFrame:
    panel = prior_totals(activity_panel(read_sources(spark, root), CFG))
    return panel.withColumns(backfill_values(MEASURES, CFG))


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Eight monthly and cumulative ratios, 0 on a zero denominator."""
    from creditcast.operators.ratios import ratio_features as _ratios

    return _ratios(_backfilled_panel(spark, root)).select("uid", "month", *RATIOS)


RANKED = [
    "consume_count",
    "consume_count_cum",
    "consume_amount",
    "consume_amount_cum",
    "loan_count",
    "loan_count_cum",
    "loan_amount",
    "loan_amount_cum",
]


def monthly_activity_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Descending rank of users within each month, ties averaged."""
    panel = materialize(_backfilled_panel(spark, root).select("uid", "month", *RANKED))
    ranks = rank_columns(panel, ["uid", "month"], "month", RANKED, CFG)
    return ranks.select("uid", "month", *[f"{c}_rank" for c in RANKED])


# ---------------------------------------------------------------- repayments


def loan_instalment_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each qualifying loan expanded into its monthly instalment schedule."""
    return instalment_schedule(read_table(spark, root, "loans"), CFG)


def build_repayment_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Per borrower, instalments due and principal outstanding per month, stored."""
    table = repayment_table(read_table(spark, root, "loans"), CFG)
    return store_run_table(spark, table, "repayment_schedule")


# ---------------------------------------------------------------- cohorts


def _cohort_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    keys, tag = co.COHORTS[name]
    panel = materialize(history_panel(read_sources(spark, root), CFG))
    out = co.cohort_deviation(panel, keys, tag)
    cols = []
    for x in co.COHORT_MEASURES:
        own = [] if x in keys else [x]
        cols += [*own, f"avg_{tag}{x}", f"median_{tag}{x}", f"dev_{tag}{x}", f"dev_{tag}median_{x}"]
    return out.select("uid", "month", *keys, *cols)


def cohort_deviation_age_sex(spark: SparkSession, root: str) -> DataFrame:
    """Deviations of nine measures from the (age, sex) cohort's mean and median."""
    return _cohort_job(spark, root, "age_sex")


def cohort_deviation_sex_limit(spark: SparkSession, root: str) -> DataFrame:
    """Deviations from the (sex, limit) cohort."""
    return _cohort_job(spark, root, "sex_limit")


def cohort_deviation_age_sex_limit(spark: SparkSession, root: str) -> DataFrame:
    """Deviations from the (age, sex, limit) cohort."""
    return _cohort_job(spark, root, "age_sex_limit")


def cohort_deviation_activation(spark: SparkSession, root: str) -> DataFrame:
    """Deviations from the activation year-and-month cohort."""
    return _cohort_job(spark, root, "activation")


def cohort_deviation_age_limit(spark: SparkSession, root: str) -> DataFrame:
    """Deviations from the (age, limit) cohort."""
    return _cohort_job(spark, root, "age_limit")


def cohort_deviation_limit(spark: SparkSession, root: str) -> DataFrame:
    """Deviations from the credit-limit cohort."""
    return _cohort_job(spark, root, "limit")


def cohort_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per month and (age, sex) cohort: minimum and maximum of the nine measures."""
    panel = history_panel(read_sources(spark, root), CFG)
    aggs = []
    for x in co.COHORT_MEASURES:
        aggs += [F.min(x).alias(f"min_{x}"), F.max(x).alias(f"max_{x}")]
    return panel.groupBy("month", "age", "sex").agg(*aggs)


def cohort_loan_deviation_age_sex(spark: SparkSession, root: str) -> DataFrame:
    """Monthly borrowing against the (age, sex) cohort's mean and median."""
    panel = loan_panel(read_sources(spark, root), CFG)
    out = co.cohort_deviation(panel, ("age", "sex"), "", ["loan_amount"])
    return out.select(
        "uid", "month", "loan_amount", "avg_loan_amount", "median_loan_amount", "dev_loan_amount",
        "dev_median_loan_amount",
    )


def cohort_median_loan_amount_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per month and (age, sex, rounded limit) cohort: size, mean and a
    sketch-based median of monthly borrowing."""
    panel = loan_panel(read_sources(spark, root), CFG).withColumn(
        "limit", F.round("limit").cast("bigint")
    )
    return panel.groupBy("month", "age", "sex", "limit").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("loan_amount").alias("avg_loan_amount"),
        F.percentile_approx("loan_amount", 0.5, 10_000).cast("double").alias("median_loan_amount"),
    )


# ---------------------------------------------------------------- training table


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The 185-column training and scoring table, stored partitioned by month."""
    table = training_table(read_sources(spark, root), CFG)
    return store_run_table(spark, table, "training_table", ["month"])


# ---------------------------------------------------------------- behaviour and profiles


def category_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Summed quantity per user, month and product category, untrimmed."""
    from creditcast.operators.behaviour import category_quantities as _cq

    return _cq(read_table(spark, root, "purchases"), CFG)


def category_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Product categories bought (positive summed quantity) per user-month."""
    from creditcast.operators.behaviour import category_breadth as _cb

    return _cb(read_table(spark, root, "users"), read_table(spark, root, "purchases"), CFG)


def click_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user, month, page and page parameter."""
    from creditcast.operators.behaviour import click_page_counts as _cp

    return _cp(read_table(spark, root, "click_log"), CFG)


def weekday_loan_profile(spark: SparkSession, root: str) -> DataFrame:
    """Borrowed amount and loan count per weekday for every user-month."""
    from creditcast.operators.behaviour import weekday_loan_profile as _wp

    return _wp(read_table(spark, root, "users"), read_table(spark, root, "loans"), CFG)


def loan_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each instalment count occurs, most frequent first."""
    from creditcast.operators.behaviour import loan_term_frequencies as _tf

    return _tf(read_table(spark, root, "loans"))


def click_item_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every page id x page parameter pair with a stable index and a seen flag."""
    from creditcast.operators.behaviour import click_item_vocabulary as _cv

    return _cv(read_table(spark, root, "click_log"))


def enriched_loans(spark: SparkSession, root: str) -> DataFrame:
    """Every loan with its borrower's attributes and days since activation."""
    from creditcast.operators.enrich import enrich_loans

    return enrich_loans(read_table(spark, root, "loans"), read_table(spark, root, "users"), CFG)


def audit_user_history(spark: SparkSession, root: str, uid: int | None = None) -> DataFrame:
    """One user's loan rows, parsed and decoded, for checking features by hand.

    Without ``uid`` the user with the most loan rows (smallest uid on ties) is shown.
    """
    from creditcast.operators.enrich import user_loan_history

    loans = read_table(spark, root, "loans")
    if uid is None:
        top = loans.groupBy("uid").count().orderBy(F.desc("count"), "uid").first()
        uid = top["uid"]
    return user_loan_history(loans, uid, CFG)


def conditional_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly loan sums and counts per user, decoded as the alternative profile does."""
    from creditcast.plans.profile import conditional_month_totals as _cmt

    return _cmt(read_table(spark, root, "loans"), CFG)


def build_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per user with monthly purchase, loan and click measures, stored."""
    from creditcast.plans.profile import user_profile

    return store_run_table(spark, user_profile(read_sources(spark, root), CFG), "user_profile")


def build_funnel_profile(spark: SparkSession, root: str) -> DataFrame:
    """The alternative profile with its original decoding and nested joins."""
    from creditcast.plans.profile import funnel_profile

    return funnel_profile(read_sources(spark, root), CFG)


# ---------------------------------------------------------------- stored predictions


def _scores_and_sources(spark: SparkSession, root: str):
    return read_table(spark, root, "model_scores"), read_sources(spark, root)


def cv_rmse_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Mean of per-fold log-scale RMSEs of each model's out-of-fold predictions."""
    from creditcast.plans.evaluation import cv_rmse, out_of_fold

    scores, src = _scores_and_sources(spark, root)
    return cv_rmse(out_of_fold(scores, src, CFG))


def thresholded_cv_rmse(spark: SparkSession, root: str) -> DataFrame:
    """CV RMSE after zeroing predictions at or below 2 on the log scale."""
    from creditcast.plans.evaluation import out_of_fold, thresholded_cv_rmse as _t

    scores, src = _scores_and_sources(spark, root)
    return _t(out_of_fold(scores, src, CFG), CFG.small_prediction_threshold)


def absolute_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each out-of-fold prediction with the truth and the absolute error."""
    from creditcast.plans.evaluation import absolute_errors as _ae
    from creditcast.plans.evaluation import out_of_fold

    scores, src = _scores_and_sources(spark, root)
    return _ae(out_of_fold(scores, src, CFG, keep_null=True))


def prediction_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histograms of predictions, truths and absolute errors per model."""
    from creditcast.plans.evaluation import out_of_fold, prediction_histograms as _ph

    scores, src = _scores_and_sources(spark, root)
    return _ph(out_of_fold(scores, src, CFG))


def clip_negative_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Scored-month predictions with negatives set to 0."""
    from creditcast.plans.ensemble import clip_negative, scored_month

    return clip_negative(scored_month(read_table(spark, root, "model_scores"), CFG))


def submission_sorted_by_target(spark: SparkSession, root: str) -> DataFrame:
    """Scored-month predictions numbered per model from lowest target."""
    from creditcast.plans.ensemble import scored_month, sorted_positions

    return sorted_positions(scored_month(read_table(spark, root, "model_scores"), CFG), CFG)


def missing_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Users lacking a usable scored-month prediction from a model."""
    from creditcast.plans.ensemble import missing_predictions as _mp

    return _mp(read_table(spark, root, "model_scores"), read_table(spark, root, "users"), CFG)


BLEND_WEIGHTS = {"m_leafwise": 0.2, "m_boost_a": 0.8}


def blend_submissions(spark: SparkSession, root: str) -> DataFrame:
    """0.2 x m_leafwise + 0.8 x m_boost_a per user, clipped, written as headed CSV."""
    from creditcast.plans.ensemble import blend, scored_month
    from creditcast.sources.predictions import run_id, write_predictions
    from creditcast.sources.workspace import new_run_dir

    out = blend(scored_month(read_table(spark, root, "model_scores"), CFG), BLEND_WEIGHTS)
    path = write_predictions(out, new_run_dir(spark, "blend"), "blend", run_id())
    return spark.read.schema("uid BIGINT, target DOUBLE").option("header", True).csv(path)


def export_model_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Every model's scored-month predictions written and read back, one headed CSV per model."""
    from creditcast.plans.ensemble import scored_month
    from creditcast.sources.predictions import export_submissions

    return export_submissions(spark, scored_month(read_table(spark, root, "model_scores"), CFG))


def model_agreement_mic(spark: SparkSession, root: str) -> DataFrame:
    """Maximal information coefficient between every ordered pair of models."""
    from creditcast.plans.ensemble import mic_matrix, scored_month

    return mic_matrix(scored_month(read_table(spark, root, "model_scores"), CFG), cfg=CFG)


# ---------------------------------------------------------------- folds and encodings


def _training_rows(spark: SparkSession, root: str) -> DataFrame:
    from creditcast.operators.panel import month_spine

    users = read_table(spark, root, "users").select("uid")
    return month_spine(users, CFG).where(F.col("month").isin(CFG.training_months))


def contiguous_fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Ten contiguous folds of training user-months in (month, uid) order."""
    from creditcast.operators.folds import contiguous_folds

    return contiguous_folds(_training_rows(spark, root), 10, CFG)


def shuffled_fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Ten balanced folds from a seeded hash of each training user-month."""
    from creditcast.operators.folds import shuffled_folds

    return shuffled_folds(_training_rows(spark, root), 10, CFG.seed, CFG)


def _labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training user-months with y = log5(next month's borrowing + 1)."""
    from creditcast.functions import log_target

    panel = next_month_target(loan_panel(read_sources(spark, root), CFG))
    return panel.where(F.col("month").isin(CFG.training_months)).withColumn(
        "y", log_target("target", CFG.amount_base)
    )


def age_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Age band encoded by the smoothed mean next-month borrowing."""
    from creditcast.operators.encoding import target_encode

    rows = _labelled_rows(spark, root)
    ages = read_table(spark, root, "users").select(F.coalesce("age", F.lit(0)).alias("age"))
    enc = target_encode(rows, "age", "y", categories=ages)
    return enc.select("age", "n_rows", F.col("age_mean"))


def noisy_feature(spark: SparkSession, root: str) -> DataFrame:
    """Monthly borrowing multiplied by (1 + 0.01 z), z a key-derived standard normal."""
    from creditcast.operators.encoding import add_noise

    panel = loan_panel(read_sources(spark, root), CFG).select("uid", "month", "loan_amount")
    return add_noise(panel, "loan_amount", 0.01, ["uid", "month"], CFG.seed)


# ---------------------------------------------------------------- component blocks


def build_category_svd_block(spark: SparkSession, root: str) -> DataFrame:
    """Three purchase-category components and the count of categories bought."""
    from creditcast.plans.blocks import category_block, store_split

    block = category_block(read_table(spark, root, "users"), read_table(spark, root, "purchases"), 3, CFG)
    return store_split(spark, block, "category_svd_block", CFG)


def build_click_svd_block(spark: SparkSession, root: str) -> DataFrame:
    """Three components of clicks per page and page parameter."""
    from creditcast.plans.blocks import click_block, store_split

    block = click_block(read_table(spark, root, "users"), read_table(spark, root, "click_log"), 3, CFG)
    return store_split(spark, block, "click_svd_block", CFG)


def build_weekday_svd_block(spark: SparkSession, root: str) -> DataFrame:
    """Three weekday-borrowing components plus next month's workdays and weekends."""
    from creditcast.plans.blocks import store_split, weekday_block

    block = weekday_block(read_table(spark, root, "users"), read_table(spark, root, "loans"), 3, CFG)
    return store_split(spark, block, "weekday_svd_block", CFG)


def weekday_loan_components_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Three weekday-borrowing components of amounts and counts at equal spread."""
    from creditcast.plans.blocks import scaled_weekday_block, store_split

    block = scaled_weekday_block(read_table(spark, root, "users"), read_table(spark, root, "loans"), 3, CFG)
    return store_split(spark, block, "scaled_weekday_block", CFG)


# ---------------------------------------------------------------- models


def _report_folds(spark: SparkSession, run: str, report: DataFrame) -> None:
    """Store the per-fold RMSE table and its means next to the predictions."""
    report.write.mode("errorifexists").parquet(f"{run}/fold_rmse")
    report.agg(
        F.avg("rmse").alias("cv_rmse"), F.avg("mean_rmse").alias("mean_predictor_rmse")
    ).write.mode("errorifexists").parquet(f"{run}/cv_rmse")


def _forecast(spark: SparkSession, root: str, name: str, result) -> DataFrame:
    from creditcast.sources.predictions import run_id, write_predictions
    from creditcast.sources.workspace import new_run_dir

    run = new_run_dir(spark, name)
    _report_folds(spark, run, result.fold_report)
    path = write_predictions(result.predictions, run, name, run_id())
    return spark.read.schema("uid BIGINT, target DOUBLE").option("header", True).csv(path)


def forecast_gbt_cv(spark: SparkSession, root: str) -> DataFrame:
    """Ten contiguous-fold gradient-boosted tree models, predictions averaged."""
    from creditcast.plans.boosted_fits import GRADIENT_BOOSTING, fold_forecast, model_rows

    rows, feats = model_rows(read_sources(spark, root), "fixed_folds", "contiguous", 10, CFG)
    return _forecast(spark, root, "gbt_cv", fold_forecast(rows, feats, GRADIENT_BOOSTING, 10, clip=False, seed=CFG.seed))


def forecast_random_forest_cv(spark: SparkSession, root: str) -> DataFrame:
    """Ten contiguous-fold random forests, predictions averaged."""
    from creditcast.plans.models import fixed_fold_cv, forest_estimator, prepare

    data = prepare(read_sources(spark, root), "fixed_folds", "contiguous", 10, CFG)
    return _forecast(spark, root, "random_forest_cv", fixed_fold_cv(data, lambda: forest_estimator(CFG.seed), 10))


def early_stopped_models(spark: SparkSession, root: str):
    """The ten shuffled-fold early-stopped boosting fits of ``root``."""
    from creditcast.plans.boosted_fits import EARLY_STOPPED, fold_forecast, model_rows

    rows, feats = model_rows(read_sources(spark, root), "early_stopped", "shuffled", 10, CFG)
    return fold_forecast(rows, feats, EARLY_STOPPED, 10, clip=True, seed=CFG.seed)


def forecast_early_stopped_boost(spark: SparkSession, root: str) -> DataFrame:
    """Ten shuffled-fold early-stopped boosted models, averaged and clipped at 0;
    fold RMSEs and split-count importances are stored with the predictions."""
    from creditcast.plans.boosted_fits import split_importance
    from creditcast.sources.workspace import new_run_dir

    result = early_stopped_models(spark, root)
    out = _forecast(spark, root, "early_stopped_boost", result)
    split_importance(result.models, result.features).write.parquet(new_run_dir(spark, "split_feature_importance"))
    return out


def split_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's share of splits in the early-stopped fold models, summed over folds."""
    from creditcast.plans.boosted_fits import split_importance

    result = early_stopped_models(spark, root)
    return split_importance(result.models, result.features)


def early_stopping_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Per fold: best round, its validation RMSE and the rounds the patience rule fits."""
    return early_stopped_models(spark, root).rounds()


def grid_search_boost(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold MSE of eight regularisation settings; the best is refitted and
    its scored-month predictions written."""
    from creditcast.plans.boosted_fits import grid_search, grid_settings, model_rows
    from creditcast.sources.predictions import run_id, write_predictions
    from creditcast.sources.workspace import new_run_dir

    rows, feats = model_rows(read_sources(spark, root), "grid", "shuffled", 5, CFG)
    report, predictions = grid_search(rows, feats, grid_settings(), 5, 5)
    run = new_run_dir(spark, "grid_search_boost")
    write_predictions(predictions.select("uid", F.col("predict").alias("target")), run, "grid_best", run_id())
    report.write.parquet(f"{run}/settings")
    rows.where("part < 5").agg(F.var_pop("label").alias("mean_predictor_mse")).write.parquet(f"{run}/baseline")
    return report


def backtest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The boosted forecast as it would have run in each month, beside what users then borrowed;
    the RMSE per month is stored with it."""
    from creditcast.plans.backtest import backtest, monthly_rmse
    from creditcast.plans.blending import borrowed_next_month
    from creditcast.sources.workspace import new_run_dir

    src, later = read_sources(spark, root), read_table(spark, root, "later_loans")
    truth = materialize(borrowed_next_month(src.users, src.loans, later, src.loan_totals, CFG.n_months, CFG))
    both = replace(src, loans=src.loans.unionByName(later))
    tested = materialize(backtest(both, truth, CFG.months()[1:], cfg=CFG))
    monthly_rmse(tested).write.parquet(new_run_dir(spark, "backtest_rmse"))
    return tested


def learn_blend_weights(spark: SparkSession, root: str) -> DataFrame:
    """The weight of each model in the best blend of out-of-fold predictions; the scored
    month's predictions are blended by it and written."""
    from creditcast.plans.blending import learn_blend_weights as _learn
    from creditcast.plans.ensemble import blend, scored_month
    from creditcast.plans.evaluation import out_of_fold
    from creditcast.sources.predictions import run_id, write_predictions
    from creditcast.sources.workspace import new_run_dir

    scores = read_table(spark, root, "model_scores")
    learned = _learn(out_of_fold(scores, read_sources(spark, root), CFG))
    weights = {r["model"]: r["weight"] for r in learned.where("weight > 0").collect()}
    if weights:
        blended = blend(scored_month(scores, CFG).dropDuplicates(["model", "uid"]), weights)
        write_predictions(blended, new_run_dir(spark, "learned_blend"), "learned_blend", run_id())
    return learned


def score_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Every model's scored-month predictions and the blend against what users borrowed."""
    from creditcast.plans.blending import borrowed_next_month, score_submissions as _score

    src = read_sources(spark, root)
    truth = borrowed_next_month(src.users, src.loans, read_table(spark, root, "later_loans"), src.loan_totals, 1, CFG)
    return _score(read_table(spark, root, "model_scores"), truth.select("uid", "real"), BLEND_WEIGHTS, CFG)


def scoring_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each activity measure of the scored month has moved from the training months."""
    from creditcast.plans.drift import drift_report

    return drift_report(read_sources(spark, root), CFG)


def reconcile_repayments(spark: SparkSession, root: str) -> DataFrame:
    """Instalments due against repayments booked, per borrower and month."""
    from creditcast.plans.reconciliation import reconcile_repayments as _reconcile

    repayments = read_table(spark, root, "repayments")
    return _reconcile(read_table(spark, root, "loans"), repayments, CFG)


def assemble_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Training table + category, click and weekday blocks, pruned for the
    fixed-fold models, missing values 0, one feature vector per user-month."""
    from creditcast.plans.features import PRESETS, assemble, model_table, select_features

    table = model_table(read_sources(spark, root), PRESETS["fixed_folds"].blocks, CFG)
    feats = select_features(table, PRESETS["fixed_folds"], CFG)
    return assemble(table, feats).select("uid", "month", "label", "features")


def constant_feature_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric training-table feature with its training-month range and
    whether it is constant there (and so dropped before modelling)."""
    from creditcast.plans.features import NOT_FEATURES, feature_ranges

    table = training_table(read_sources(spark, root), CFG)
    numeric = {"int", "bigint", "double"}
    cols = [f.name for f in table.schema.fields if f.name not in NOT_FEATURES and f.dataType.simpleString() in numeric]
    train = table.where(F.col("month").isin(CFG.training_months))
    return feature_ranges(train, cols)


def build_all_feature_svd_block(spark: SparkSession, root: str) -> DataFrame:
    """Two components of every numeric training-table feature (constant ones,
    period totals and the deny-list excluded), stored by split."""
    from creditcast.plans.blocks import all_feature_block, store_split
    from creditcast.plans.features import PRESETS, select_features

    table = materialize_training(spark, root)
    feats = select_features(table, PRESETS["all_feature"], CFG)
    return store_split(spark, all_feature_block(table, feats, 2), "all_feature_svd_block", CFG)


def materialize_training(spark: SparkSession, root: str) -> DataFrame:
    return materialize(training_table(read_sources(spark, root), CFG))


# ---------------------------------------------------------------- streams and merges
#
# Each keeps its table and checkpoint in the folder ``work``. Called again with the
# same folder it goes on where it stopped; without one it starts in a fresh folder.


def _table_glob(root: str, name: str) -> str:
    """A glob naming exactly one table file (file streams watch folders or globs)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return f"{path[:-1]}[{path[-1]}]"


def stream_loan_stats_upsert(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Monthly loan totals per user kept by a checkpointed streaming upsert."""
    from creditcast.sources.workspace import new_run_dir
    from creditcast.streaming.jobs import LOAN_KEYS, LOAN_VALUES, loan_stats_stream
    from creditcast.streaming.keyed_table import read_keyed

    run = work or new_run_dir(spark, "stream_loan_stats")
    loan_stats_stream(spark, _table_glob(root, "loans"), f"{run}/checkpoint", f"{run}/table", CFG)
    return read_keyed(spark, f"{run}/table", LOAN_KEYS, LOAN_VALUES)


def stream_click_counts_upsert(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Monthly click counts per user and page kept by a checkpointed streaming upsert."""
    from creditcast.sources.workspace import new_run_dir
    from creditcast.streaming.jobs import CLICK_KEYS, CLICK_VALUES, click_counts_stream
    from creditcast.streaming.keyed_table import read_keyed

    run = work or new_run_dir(spark, "stream_click_counts")
    click_counts_stream(spark, _table_glob(root, "click_log"), f"{run}/checkpoint", f"{run}/table", CFG)
    return read_keyed(spark, f"{run}/table", CLICK_KEYS, CLICK_VALUES)


def stream_purchase_cleaning(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Clean purchase rows from a checkpointed stream; others go to quarantine."""
    from creditcast.sources.workspace import new_run_dir
    from creditcast.streaming.jobs import CLEAN_COLUMNS, purchase_cleaning_stream

    run = work or new_run_dir(spark, "stream_purchase_cleaning")
    users = read_table(spark, root, "users")
    purchase_cleaning_stream(
        spark, _table_glob(root, "purchases"), users, f"{run}/checkpoint", f"{run}/clean", f"{run}/quarantine", CFG
    )
    from creditcast.sources.commits import read_parts

    return read_parts(spark, f"{run}/clean").select(*CLEAN_COLUMNS)


def monthly_activity_merge(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-user monthly loan, purchase and click counts merged into a stored table."""
    from creditcast.sources.workspace import new_run_dir
    from creditcast.streaming.merge import merge_monthly_activity

    run = work or new_run_dir(spark, "monthly_activity")
    return merge_monthly_activity(spark, read_sources(spark, root), f"{run}/table", CFG)


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each check per source; unusable rows written to a quarantine table."""
    from creditcast.sources.quality import quality_report
    from creditcast.sources.workspace import new_run_dir

    report, quarantine = quality_report(read_sources(spark, root), CFG)
    run = new_run_dir(spark, "source_quality")
    quarantine.write.mode("errorifexists").partitionBy("source").parquet(f"{run}/quarantine")
    return report


def month_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide user profile read back as one row per user and month."""
    from creditcast.plans.profile import PROFILE_MEASURES, month_snapshots as _snapshots, user_profile

    wide = store_run_table(spark, user_profile(read_sources(spark, root), CFG), "user_profile")
    return _snapshots(wide, ["uid", "age", "sex", "active_date", "limit"], PROFILE_MEASURES, CFG)
