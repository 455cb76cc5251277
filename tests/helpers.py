"""Builders of small made-up source tables for tests; amounts are given
decoded and stored encoded, as in the real files."""

from __future__ import annotations

import math

from creditcast.sources.tables import SCHEMAS, Sources


def enc(x):
    """Encode a decoded amount as log5(x + 1)."""
    return None if x is None else math.log(x + 1, 5)


def sources(spark, users=(), loans=(), totals=(), purchases=(), clicks=()) -> Sources:
    def df(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return Sources(
        users=df("users", [(u, a, s, d, enc(l)) for u, a, s, d, l in users]),
        loans=df("loans", [(u, t, enc(a), n) for u, t, a, n in loans]),
        loan_totals=df("loan_totals", [(u, m, enc(x)) for u, m, x in totals]),
        purchases=df("purchases", [(u, t, enc(p), q, c, enc(d)) for u, t, p, q, c, d in purchases]),
        click_log=df("click_log", list(clicks)),
    )
