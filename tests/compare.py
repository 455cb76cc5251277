"""Helpers that compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("users", "loans", "loan_totals", "purchases", "click_log", "model_scores", "later_loans", "repayments")


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        text = str(v)[:19]
        return text[:10] if text.endswith(" 00:00:00") else text
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _order(row: tuple):
    """Sort by the non-numeric fields first, then by coarsely rounded numbers
    (integers and floats alike, as NULL-holding integer columns may arrive as
    floats), so values that differ in the last digits still pair up."""
    exact = tuple(repr(v) for v in row if not _is_number(v))
    rough = tuple(repr(round(float(v), 2)) for v in row if _is_number(v))
    return exact + rough


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel_tol: float = 1e-6) -> None:
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(duck_pdf.columns), (cols, list(duck_pdf.columns))
    a = sorted(_rows(spark_pdf, cols), key=_order)
    b = sorted(_rows(duck_pdf, cols), key=_order)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    mismatches = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x == y:
                continue
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6):
                    continue
            mismatches.append((c, ra, rb))
            break
        if len(mismatches) > 5:
            break
    assert not mismatches, mismatches
