"""Post-processing and comparison of several models' scored-month predictions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.operators.ranking import numbered_rows, value_positions


def scored_month(scores: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """The predictions made for the scored (last) month: model, uid, target."""
    return scores.where(F.col("month") == F.lit(cfg.last_month)).select("model", "uid", "target")


def clip_negative(preds: DataFrame, col: str = "target") -> DataFrame:
    """Negative predictions become 0; NULL stays NULL."""
    return preds.withColumn(col, F.when(F.col(col) < 0, F.lit(0.0)).otherwise(F.col(col)))


def sorted_positions(preds: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """position = 1-based index of each row within its model when ordered by
    target then uid, NULL targets last.

    Rows are sorted in ranges, so a model or a tied value holding most rows is
    still split across tasks.
    """
    return numbered_rows(preds, ["model"], [F.col("target").asc_nulls_last(), F.col("uid").asc()], cfg)


def missing_predictions(scores: DataFrame, users: DataFrame, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """(model, uid, reason) for every known user lacking a usable scored-month
    prediction from a model: 'absent' (no row) or 'null' (NULL target).

    The model names are a handful of values, gathered once; every user is
    expanded by them (the product is the set of expected predictions) and
    matched against the stored rows with one join.
    """
    models = [r["model"] for r in scores.select("model").distinct().orderBy("model").collect()]
    expected = users.select("uid").withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))
    stored = scored_month(scores, cfg).withColumn("present", F.lit(True))
    joined = expected.join(stored, ["model", "uid"], "left")
    return joined.where(F.col("present").isNull() | F.col("target").isNull()).select(
        "model",
        "uid",
        F.when(F.col("present").isNull(), F.lit("absent")).otherwise(F.lit("null")).alias("reason"),
    )


def blend(preds: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Weighted sum of the given models' predictions per user, negatives clipped.

    Only users with a non-null prediction from every weighted model are kept.
    """
    w = preds.where(F.col("model").isin(list(weights)) & F.col("target").isNotNull())
    weight = F.create_map(*[x for m, v in weights.items() for x in (F.lit(m), F.lit(float(v)))])
    out = w.groupBy("uid").agg(
        F.sum(weight[F.col("model")] * F.col("target")).alias("target"),
        F.count_distinct("model").alias("n_models"),
    )
    out = out.where(F.col("n_models") == len(weights)).select("uid", "target")
    return clip_negative(out)


# ---------------------------------------------------------------- agreement (MIC)


def quantile_bins(preds: DataFrame, resolution: int, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """(model, uid) -> bin in 0..resolution-1 by rank; tied values share a bin."""
    known = preds.where(F.col("target").isNotNull())
    pos = value_positions(known, ["model"], "target", cfg=cfg)
    n = known.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    binned = pos.join(n, "model").withColumn(
        "bin", F.floor(F.col("n_before") * resolution / F.col("n")).cast("int")
    )
    return known.join(binned.select("model", "target", "bin"), ["model", "target"]).select("model", "uid", "bin")


def _equal_groups(counts: np.ndarray, k: int) -> np.ndarray:
    """Merge the rows of ``counts`` (ordered rank bins) into k consecutive groups."""
    g = counts.shape[0]
    return np.add.reduceat(counts, np.unique(np.floor(np.arange(k) * g / k).astype(int)), axis=0)


def _best_partitions(joint: np.ndarray, max_groups: int) -> np.ndarray:
    """For k = 1..max_groups, the largest n * I(X;Y) when the ordered rows of
    ``joint`` (x bins by y groups) are merged into k consecutive groups.

    Dynamic programming over prefix sums: merging rows a..b-1 costs
    n_ab * H(Y | group); the best k-group split minimises the total cost.
    """
    g, _ = joint.shape
    prefix = np.vstack([np.zeros((1, joint.shape[1])), np.cumsum(joint, axis=0)])
    seg = prefix[None, :, :] - prefix[:, None, :]
    tot = seg.sum(axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        logs = np.where(seg > 0, np.log(seg / tot[:, :, None]), 0.0)
    cost = -(seg * logs).sum(axis=2)
    upper = np.triu(np.ones((g + 1, g + 1), dtype=bool), 1)
    cost = np.where(upper, cost, np.inf)
    n = joint.sum()
    col = joint.sum(axis=0)
    h_y = -float((col[col > 0] * np.log(col[col > 0] / n)).sum())
    best = np.full(max_groups + 1, -np.inf)
    f = cost[0].copy()
    best[1] = h_y - f[g]
    for k in range(2, max_groups + 1):
        f = np.min(f[:, None] + cost, axis=0)
        best[k] = h_y - f[g]
    return best


def _mic_from_counts(counts: np.ndarray, n: int, exponent: float) -> float:
    """Maximal information coefficient from a table of rank-bin counts.

    For each number of equal-frequency groups on one axis, the other axis is
    partitioned optimally (dynamic programming over its rank bins); both
    orientations are tried and grids are limited to a * b <= n^exponent.
    """
    if n < 4:
        return 0.0
    bound = n**exponent
    best = 0.0
    for table in (counts, counts.T):
        g = table.shape[1]
        for y in range(2, g + 1):
            max_x = min(int(bound // y), table.shape[0])
            if max_x < 2:
                break
            joint = _equal_groups(table.T, y).T
            if int((joint.sum(axis=0) > 0).sum()) < 2:
                continue
            scores = _best_partitions(joint, max_x)
            for x in range(2, max_x + 1):
                if np.isfinite(scores[x]):
                    best = max(best, float(scores[x]) / n / math.log(min(x, y)))
    return float(min(best, 1.0))


def mic_matrix(preds: DataFrame, alpha: float = 0.6, resolution: int = 48, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Maximal information coefficient for every ordered pair of models.

    Each model's predictions are cut once into ``resolution`` rank bins (ties
    kept together). One pass counts, for every unordered pair, the users in
    each (bin_a, bin_b) cell; that table has at most resolution^2 cells per
    pair whatever the number of users, and only it reaches the driver. There,
    for grids with a*b <= n^alpha, one axis is cut into equal-frequency groups
    and the other is partitioned optimally over its rank bins, in both
    orientations (the approximation of Reshef et al., restricted to the rank
    bins). A model against itself scores 1 unless its predictions are constant.
    """
    spark = preds.sparkSession
    bins = quantile_bins(preds, resolution, cfg)
    models = [r["model"] for r in preds.select("model").distinct().orderBy("model").collect()]
    wide = bins.groupBy("uid").pivot("model", models).agg(F.first("bin"))
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1 :]]
    cells = (
        wide.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a}`").alias("x"), F.col(f"`{b}`").alias("y"))
                        for a, b in pairs
                    ]
                )
            ).alias("p")
        )
        .select("p.*")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("a", "b", "x", "y")
        .count()
        .collect()
    )
    tables = {p: np.zeros((resolution, resolution)) for p in pairs}
    for r in cells:
        tables[(r["a"], r["b"])][r["x"], r["y"]] += r["count"]
    sizes = {
        r["model"]: (r["n"], r["lo"], r["hi"])
        for r in preds.where(F.col("target").isNotNull())
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("n"), F.min("target").alias("lo"), F.max("target").alias("hi"))
        .collect()
    }
    rows = []
    for a, b in pairs:
        t = tables[(a, b)]
        n = int(t.sum())
        constant = sizes[a][1] == sizes[a][2] or sizes[b][1] == sizes[b][2]
        mic = 0.0 if constant else _mic_from_counts(t, n, alpha)
        rows += [(a, b, n, float(mic)), (b, a, n, float(mic))]
    for m in models:
        n, lo, hi = sizes.get(m, (0, None, None))
        rows.append((m, m, int(n), 0.0 if lo == hi else 1.0))
    return spark.createDataFrame(rows, "model_a STRING, model_b STRING, n_users BIGINT, mic DOUBLE")
