"""Ranks and positions over very large groups without a one-task window.

A window ``partitionBy(month).orderBy(value)`` sends a whole month to one
task. Instead, rows are sorted into ranges by group and value: a large group,
or a value that very many rows share, spreads over several partitions, and
small groups share one. The ranges are stored with their numbers and ranked
one by one; a small table of their sizes supplies each range's offset within
its group. The result is exact, wherever the ranges are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.sources.workspace import materialize


def _in_ranges(df: DataFrame, order: list[Column], cfg: CreditConfig) -> DataFrame:
    """``df`` stored in ranges of ``order``, with the range's number in ``_range``."""
    parts = [cfg.rank_buckets] if cfg.rank_buckets else []
    return materialize(df.repartitionByRange(*parts, *order).withColumn("_range", F.spark_partition_id()))


def _offsets(ranged: DataFrame, group_cols: list[str], rows: Column) -> DataFrame:
    """(group, _range) -> the group's rows in earlier ranges and in all ranges."""
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*group_cols, "_range").agg(rows.alias("_rows"))
    return sizes.select(
        *group_cols,
        "_range",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(group).alias("n_group"),
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the right side's keys are dropped."""
    if not keys:
        raise ValueError("join_null_safe needs keys")
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _ranked_values(
    df: DataFrame, group_cols: list[str], value_col: str, descending: bool, cfg: CreditConfig
) -> DataFrame:
    """Distinct (group, value) with n_ties, n_before and n_group, the rows of the group."""
    value = F.col(value_col).desc_nulls_first() if descending else F.col(value_col).asc()
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n_ties"))
    ranged = _in_ranges(counts, [*map(F.col, group_cols), value], cfg)
    within = Window.partitionBy("_range", *group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_before", F.coalesce(F.sum("n_ties").over(within), F.lit(0)))
    placed = join_null_safe(ranked, _offsets(ranged, group_cols, F.sum("n_ties")), [*group_cols, "_range"])
    return placed.select(
        *group_cols, value_col, "n_ties", (F.col("_offset") + F.col("_before")).alias("n_before"), "n_group"
    )


def value_positions(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    descending: bool = False,
    cfg: CreditConfig = DEFAULT,
) -> DataFrame:
    """Distinct (group, value) with ``n_ties`` (rows holding the value) and
    ``n_before`` (rows of the group strictly before it in the order)."""
    if not group_cols:
        whole = df.withColumn("_all", F.lit(0))
        return value_positions(whole, ["_all"], value_col, descending, cfg).drop("_all")
    return _ranked_values(df, group_cols, value_col, descending, cfg).drop("n_group")


def average_rank_desc(
    df: DataFrame, group_cols: list[str], value_col: str, cfg: CreditConfig = DEFAULT
) -> DataFrame:
    """Distinct (group, value) -> rank with the largest value = 1 and tied
    values sharing the mean of their ranks."""
    pos = value_positions(df, group_cols, value_col, descending=True, cfg=cfg)
    return pos.select(*group_cols, value_col, _average_rank())


def _average_rank() -> Column:
    return (F.col("n_before") + (F.col("n_ties") + 1) / 2.0).alias("rank")


#: A value that more than one in so many rows of its group share is common.
COMMON = 1000


def _join_ranks(rows: DataFrame, ranks: DataFrame, by: list[str]) -> DataFrame:
    """Adds ``rank`` to each row, joined on ``by``, however many rows share a value.

    A group has fewer than ``COMMON`` common values, so theirs are broadcast and their
    rows stay where they are; only rows with other values are shuffled.
    """
    is_common = F.col("n_ties") * COMMON > F.col("n_group")
    common = F.broadcast(ranks.where(is_common).select(*by, "rank"))
    others = rows.join(common, by, "left_anti").join(ranks.where(~is_common).select(*by, "rank"), by, "left")
    return rows.join(common, by).unionByName(others)


def rank_columns(
    df: DataFrame,
    key_cols: list[str],
    group_col: str,
    value_cols: list[str],
    cfg: CreditConfig = DEFAULT,
    digits: int = 6,
) -> DataFrame:
    """{x}_rank for each x of ``value_cols``, ranked within ``group_col``.

    Values are rounded to ``digits`` decimals first, so that sums that are
    equal up to floating-point order effects tie whatever the partitioning.
    The columns are unpivoted into one long table so that all of them are
    ranked by a single pass, then pivoted back per key.
    """
    stacked = df.select(
        *key_cols,
        group_col,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("measure"), F.round(F.col(c).cast("double"), digits).alias("value"))
                    for c in value_cols
                ]
            )
        ).alias("_m"),
    ).select(*key_cols, group_col, "_m.measure", "_m.value")
    ranks = _ranked_values(stacked, [group_col, "measure"], "value", True, cfg).withColumn("rank", _average_rank())
    joined = _join_ranks(stacked, materialize(ranks), [group_col, "measure", "value"])
    keys = [k for k in key_cols if k != group_col]
    wide = joined.groupBy(*keys, group_col).pivot("measure", list(value_cols)).agg(F.first("rank"))
    return wide.withColumnsRenamed({c: f"{c}_rank" for c in value_cols})


def numbered_rows(
    df: DataFrame, group_cols: list[str], order: list[Column], cfg: CreditConfig = DEFAULT
) -> DataFrame:
    """Adds ``position``: the 1-based index of each row when its group is sorted by ``order``."""
    ranged = _in_ranges(df, [*map(F.col, group_cols), *order], cfg)
    within = F.row_number().over(Window.partitionBy("_range", *group_cols).orderBy(*order))
    placed = join_null_safe(
        ranged.withColumn("_row", within), _offsets(ranged, group_cols, F.count(F.lit(1))), [*group_cols, "_range"]
    )
    return placed.select(*df.columns, (F.col("_offset") + F.col("_row")).alias("position"))


def means_and_medians(
    df: DataFrame, group_cols: list[str], value_col: str, cfg: CreditConfig = DEFAULT
) -> DataFrame:
    """(group) -> mean and exact median (the mean of the two middle values for even counts).

    NULL values are ignored; a NULL group key forms its own group. Both come from
    one stored table of distinct values and their counts.
    """
    known = df.where(F.col(value_col).isNotNull())
    ranked = _ranked_values(known, group_cols, value_col, False, cfg)
    value, end = F.col(value_col), F.col("n_before") + F.col("n_ties")

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("n_before") <= place) & (place < end), value))

    last = F.col("n_group") - 1
    return ranked.groupBy(*group_cols).agg(
        (F.sum(value * F.col("n_ties")) / F.sum("n_ties")).alias("mean"),
        ((at(F.floor(last / 2)) + at(F.ceil(last / 2))) / 2).alias("median"),
    )


def exact_group_medians(
    df: DataFrame, group_cols: list[str], value_cols: list[str], cfg: CreditConfig = DEFAULT
) -> DataFrame:
    """(group) -> median_{x} for each x, exact, NULLs ignored."""
    items = [F.struct(F.lit(x).alias("_measure"), F.col(x).cast("double").alias("_value")) for x in value_cols]
    stacked = df.select(*group_cols, F.inline(F.array(*items)))
    medians = means_and_medians(stacked, [*group_cols, "_measure"], "_value", cfg)
    return medians.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("_measure") == x, F.col("median"))).alias(f"median_{x}") for x in value_cols]
    )


def distribution_gap(
    df: DataFrame, group_col: str, value_col: str, first: Column, cfg: CreditConfig = DEFAULT
) -> DataFrame:
    """(group) -> gap: the largest difference, over all values v, between the shares of
    rows at or below v among rows where ``first`` holds and among the others.

    Values are sorted in ranges, so no group's values meet in one task. Without
    rows on one of the two sides the gap is NULL.
    """
    counts = df.groupBy(group_col, value_col).agg(F.count_if(first).alias("_a"), F.count_if(~first).alias("_b"))
    ranged = _in_ranges(counts, [F.col(group_col), F.col(value_col)], cfg)
    sizes = ranged.groupBy(group_col).agg(F.sum("_a").alias("_all_a"), F.sum("_b").alias("_all_b"))
    upto = Window.partitionBy("_range", group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.withColumns({"_upto_a": F.sum("_a").over(upto), "_upto_b": F.sum("_b").over(upto)})
    for side in ("_a", "_b"):
        earlier = _offsets(ranged, [group_col], F.sum(side)).select(group_col, "_range", F.col("_offset").alias(f"_before{side}"))
        running = running.join(earlier, [group_col, "_range"])
    share_a, share_b = (F.try_divide(F.col(f"_before{s}") + F.col(f"_upto{s}"), F.col(f"_all{s}")) for s in ("_a", "_b"))
    return running.join(sizes, group_col).groupBy(group_col).agg(F.max(F.abs(share_a - share_b)).alias("gap"))
