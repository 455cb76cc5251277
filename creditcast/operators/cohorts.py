"""Cohort comparisons: each user-month against the mean and median of its cohort.

One aggregate per cohort kind computes every statistic of every measure
(partial aggregation, one shuffle); the result has one row per month and
cohort and is joined back on the cohort keys. Null keys form their own
cohort (null-safe join). AQE broadcasts the statistics when their measured
size is small and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.operators.ranking import exact_group_medians, join_null_safe, means_and_medians
from creditcast.sources.workspace import materialize

COHORT_MEASURES = (
    "consume_amount_cum",
    "loan_amount_cum",
    "loan_amount",
    "click_count_cum",
    "click_count",
    "limit",
    "actived_months",
    "lmp_reste",
    "lmp_pay",
)

# cohort name -> (key columns, column tag)
COHORTS = {
    "age_sex": (("age", "sex"), ""),
    "sex_limit": (("sex", "limit"), "sl_"),
    "age_sex_limit": (("age", "sex", "limit"), "three_"),
    "activation": (("active_year", "active_month"), "date_"),
    "age_limit": (("age", "limit"), "al_"),
    "limit": (("limit",), "sex_"),
}

# Cohorts used by the training table.
TRAINING_COHORTS = ("age_sex", "sex_limit", "age_sex_limit", "activation")


def cohort_statistics(
    panel: DataFrame,
    keys,
    measures=COHORT_MEASURES,
    tag: str = "",
    extremes: bool = False,
    approx_median: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """(month, *keys) -> avg_{tag}{x}, median_{tag}{x} [, min_{tag}{x}, max_{tag}{x}].

    Means and extremes come from one partial aggregate. Exact medians come
    from ``exact_group_medians``, which never holds a whole cohort in one
    task; ``approx_median`` uses a ``percentile_approx`` sketch instead.
    """
    aggs = []
    for x in measures:
        aggs.append(F.avg(x).alias(f"avg_{tag}{x}"))
        if approx_median:
            aggs.append(F.percentile_approx(x, 0.5, accuracy).cast("double").alias(f"median_{tag}{x}"))
        if extremes:
            aggs.append(F.min(x).alias(f"min_{tag}{x}"))
            aggs.append(F.max(x).alias(f"max_{tag}{x}"))
    group = ["month", *keys]
    stats = panel.groupBy(*group).agg(*aggs)
    if approx_median:
        return stats
    medians = exact_group_medians(panel, group, list(measures)).withColumnsRenamed(
        {f"median_{x}": f"median_{tag}{x}" for x in measures}
    )
    return join_null_safe(stats, medians, group, "left")


def _cohort_key(keys) -> F.Column:
    """One text key per cohort: NULL values stay distinguishable and equal to each other."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def many_cohort_statistics(panel: DataFrame, cohorts: dict, measures=COHORT_MEASURES) -> DataFrame:
    """Mean and exact median of every measure for several cohort kinds at once.

    ``cohorts`` maps a name to its key columns. The panel is unpivoted once
    into rows of numbers: cohort kind, measure, the key columns (NULL if the kind
    has no such key), month and value. Their counts are stored once and serve the
    means and medians of every cohort kind; names and text keys are made from the
    few results only. Returns (cohort, cohort_key, month, measure, mean, median).
    """
    columns = list(dict.fromkeys(k for keys in cohorts.values() for k in keys))
    names = {c: f"_k{i}" for i, c in enumerate(columns)}
    kinds = [
        F.struct(
            F.lit(i).alias("_kind"),
            *[(F.col(c) if c in keys else F.lit(None).cast(panel.schema[c].dataType)).alias(names[c]) for c in columns],
        )
        for i, keys in enumerate(cohorts.values())
    ]
    values = [F.struct(F.lit(i).alias("_measure"), F.col(x).cast("double").alias("value")) for i, x in enumerate(measures)]
    long = panel.select("month", F.array(*values).alias("_values"), F.inline(F.array(*kinds)))
    long = long.select("month", "_kind", *names.values(), F.inline("_values"))
    found = means_and_medians(long, ["_kind", *names.values(), "month", "_measure"], "value")

    def by_kind(of_kind: list[F.Column]) -> F.Column:
        return F.coalesce(*[F.when(F.col("_kind") == i, c) for i, c in enumerate(of_kind)])

    return found.select(
        by_kind([F.lit(name) for name in cohorts]).alias("cohort"),
        by_kind([F.to_json(F.struct(*[F.col(names[k]).alias(k) for k in keys])) for keys in cohorts.values()]).alias("cohort_key"),
        "month",
        F.element_at(F.array(*map(F.lit, measures)), F.col("_measure") + 1).alias("measure"),
        "mean",
        "median",
    )


def attach_cohort_statistics(panel: DataFrame, stats: DataFrame, cohorts: dict, tags: dict, measures=COHORT_MEASURES) -> DataFrame:
    """Join each cohort kind's statistics back as avg_{tag}{x} and median_{tag}{x}."""
    out = panel
    for name, keys in cohorts.items():
        tag = tags[name]
        wide = (
            stats.where(F.col("cohort") == name)
            .groupBy("cohort_key", "month")
            .agg(
                *[F.max(F.when(F.col("measure") == x, F.col("mean"))).alias(f"avg_{tag}{x}") for x in measures],
                *[F.max(F.when(F.col("measure") == x, F.col("median"))).alias(f"median_{tag}{x}") for x in measures],
            )
        )
        out = out.withColumn("_ck", _cohort_key(keys)).join(
            wide.withColumnRenamed("cohort_key", "_ck"), ["_ck", "month"], "left"
        ).drop("_ck")
    return out


def deviation_columns(measures, tag: str) -> dict:
    """dev_{tag}{x} = (x - mean) / mean, NULL when the mean is 0;
    dev_{tag}median_{x} = (x - median) / median, 0 when the median is 0."""
    out = {}
    for x in measures:
        mean, med, v = F.col(f"avg_{tag}{x}"), F.col(f"median_{tag}{x}"), F.col(x)
        out[f"dev_{tag}{x}"] = F.when(mean != 0, (v - mean) / mean)
        out[f"dev_{tag}median_{x}"] = F.when(med == 0, F.lit(0.0)).otherwise((v - med) / med)
    return out


def join_on_cohort(panel: DataFrame, stats: DataFrame, keys) -> DataFrame:
    """Left join on month and the cohort keys, NULL keys matching each other."""
    renamed = stats.withColumnsRenamed({k: f"_cohort_{k}" for k in ("month", *keys)})
    cond = [panel[k].eqNullSafe(renamed[f"_cohort_{k}"]) for k in ("month", *keys)]
    joined = panel.join(renamed, cond, "left")
    return joined.drop(*[f"_cohort_{k}" for k in ("month", *keys)])


def cohort_deviation(panel: DataFrame, keys, tag: str = "", measures=COHORT_MEASURES) -> DataFrame:
    """Adds avg_, median_, dev_ and dev_median_ columns of one cohort kind."""
    return add_cohort_columns(panel, {"c": tuple(keys)}, {"c": tag}, measures)


def add_cohort_columns(
    panel: DataFrame, cohorts: dict, tags: dict, measures=COHORT_MEASURES, to: DataFrame | None = None
) -> DataFrame:
    """Adds the cohort columns of several kinds to ``panel``, or to the rows ``to`` made from it.

    ``panel`` should be materialised, as it is read once for the statistics and once for the joins.
    """
    # One row per cohort, month and measure: small, stored once for all the joins.
    stats = materialize(many_cohort_statistics(panel, cohorts, measures))
    out = attach_cohort_statistics(panel if to is None else to, stats, cohorts, tags, measures)
    devs = {}
    for name in cohorts:
        devs.update(deviation_columns(measures, tags[name]))
    return out.withColumns(devs)


def cohort_feature_columns(measures=COHORT_MEASURES, cohorts=TRAINING_COHORTS) -> list[str]:
    cols = []
    for name in cohorts:
        tag = COHORTS[name][1]
        for x in measures:
            cols += [f"avg_{tag}{x}", f"median_{tag}{x}", f"dev_{tag}{x}", f"dev_{tag}median_{x}"]
    return cols
