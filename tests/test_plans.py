"""Physical-plan checks: feature jobs stay on the JVM and never gather a
whole table into one partition."""

import io
import contextlib

import pytest

from creditcast import jobs

PLAN_JOBS = [
    "monthly_loan_stats",
    "monthly_click_counts",
    "next_month_borrowing_target",
    "limit_breach_history",
    "prior_activity_totals",
    "ratio_features",
    "monthly_activity_ranks",
    "loan_instalment_schedule",
    "cohort_loan_deviation_age_sex",
    "category_quantities",
    "click_page_counts",
    "weekday_loan_profile",
    "enriched_loans",
    "cv_rmse_by_model",
    "submission_sorted_by_target",
    "missing_predictions",
    "shuffled_fold_assignment",
    "contiguous_fold_assignment",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _single_partition_inputs(plan: str) -> list[str]:
    """Operators feeding each single-partition exchange of a formatted plan."""
    lines = plan.splitlines()
    tree = [l for l in lines if l.strip() and not l.startswith("(")]
    out = []
    for i, line in enumerate(tree):
        if "Exchange SinglePartition" in line and i + 1 < len(tree):
            out.append(tree[i + 1])
    return out


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_and_no_single_partition(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node
    # A whole-table rank sends only partial aggregates (one row per task) and
    # its per-bucket sizes through one partition, never the rows themselves.
    for feeder in _single_partition_inputs(plan):
        assert "HashAggregate" in feeder or "ObjectHashAggregate" in feeder, feeder


def test_window_jobs_push_filters_and_prune_columns(spark, sf0001):
    plan = _plan(jobs.monthly_click_counts(spark, sf0001))
    assert "PushedFilters: [IsNotNull(click_time), GreaterThanOrEqual(click_time,2016-08-01)" in plan
    assert "ReadSchema: struct<uid:bigint,click_time:string>" in plan
