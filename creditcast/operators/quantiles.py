"""Exact and approximate quantiles of one column over a whole table.

``exact_quantile`` never gathers the column in one place. One aggregate pass
returns the row count, the value range, a distinct-count estimate and a value
bracket around the wanted rank from ``percentile_approx`` (whose rank error is
bounded by 1 / accuracy). A second pass counts rows below and inside the
bracket. Only when the bracket holds few distinct values are they brought to
the driver, as (value, count) pairs; otherwise the search repeats on the rows
inside the bracket. The result is the linear interpolation between the two
closest ranks, as in SQL's ``percentile``/``quantile_cont``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
SMALL_DISTINCT = 20_000


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = ACCURACY) -> float | None:
    """``percentile_approx``; its value has rank within n / accuracy of q * n."""
    row = df.agg(F.percentile_approx(col, q, accuracy).alias("v")).first()
    return None if row is None or row["v"] is None else float(row["v"])


def _pick(pairs, targets: list[int]) -> list[float]:
    """Values at 0-based ranks from sorted (value, count) pairs."""
    order = sorted(range(len(targets)), key=lambda j: targets[j])
    res = [0.0] * len(targets)
    seen, i = 0, 0
    for v, c in pairs:
        seen += c
        while i < len(order) and targets[order[i]] < seen:
            res[order[i]] = float(v)
            i += 1
    return res


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """Linear-interpolated quantile between the closest ranks (NULLs ignored)."""
    sub = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    offset, n_total, margin = 0, None, 2.0
    frac_lo = frac_hi = q
    while True:
        eps = margin / ACCURACY
        probe = F.array(F.lit(max(0.0, frac_lo - eps)), F.lit(min(1.0, frac_hi + eps)))
        s = sub.agg(
            F.count(F.lit(1)).alias("n"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
            F.approx_count_distinct("v").alias("d"),
            F.percentile_approx("v", probe, ACCURACY).alias("b"),
        ).first()
        n = s["n"]
        if n_total is None:
            if n == 0:
                return None
            n_total = n
            pos = q * (n_total - 1)
            ranks = [math.floor(pos), math.ceil(pos)]
        local = [r - offset for r in ranks]
        if s["lo"] == s["hi"]:
            lo_v = hi_v = float(s["lo"])
            break
        if s["d"] <= SMALL_DISTINCT:
            pairs = [(r["v"], r["count"]) for r in sub.groupBy("v").count().orderBy("v").collect()]
            lo_v, hi_v = _pick(pairs, local)
            break
        a = -math.inf if frac_lo - eps <= 0 else s["b"][0]
        b = math.inf if frac_hi + eps >= 1 else s["b"][1]
        inside = (F.col("v") >= F.lit(a)) & (F.col("v") <= F.lit(b))
        c = sub.agg(
            F.count_if(F.col("v") < F.lit(a)).alias("below"), F.count_if(inside).alias("inside")
        ).first()
        if c["below"] <= local[0] and c["below"] + c["inside"] > local[1] and c["inside"] < n:
            sub = sub.where(inside)
            offset += c["below"]
            m = c["inside"]
            frac_lo, frac_hi = (local[0] - c["below"]) / m, (local[1] - c["below"] + 1) / m
            margin = 2.0
        elif margin < ACCURACY / 8:
            margin *= 4
        else:
            # The sketch keeps missing; Spark's exact aggregate finishes the job.
            exprs = [F.percentile("v", min(1.0, max(0.0, r / max(n - 1, 1)))) for r in local]
            lo_v, hi_v = [float(x) for x in sub.agg(*exprs).first()]
            break
    pos = q * (n_total - 1)
    return lo_v + (pos - ranks[0]) * (hi_v - lo_v)
