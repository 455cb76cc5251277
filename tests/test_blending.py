"""Learned blend weights against a fine search, drift against its definition, scaled components against numpy."""

import itertools

import numpy as np
import pytest
from creditcast.operators.ranking import distribution_gap
from pyspark.sql import functions as F


def test_distribution_gap_with_ties(spark):
    rng = np.random.default_rng(2)
    rows = [(g, float(rng.integers(0, 6)), bool(rng.random() < 0.4)) for g in "xxyyy" for _ in range(150)] + [("z", 1.0, True)]
    got = {r["g"]: r["gap"] for r in distribution_gap(spark.createDataFrame(rows, "g string, v double, a boolean"), "g", "v", F.col("a")).collect()}
    for group in "xy":
        a, b = (np.array([v for g, v, side in rows if g == group and side == want]) for want in (True, False))
        assert got[group] == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in range(6)))
    assert got["z"] is None
