"""Component blocks equal projections on numpy's top right singular vectors."""

import duckdb
import numpy as np
import pytest

from creditcast import jobs

PARSE = "CASE WHEN regexp_full_match(COL, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?') THEN try_cast(COL AS TIMESTAMP) END"
SPINE = """SELECT u.uid, m.month FROM read_parquet('{root}/users.parquet') u,
  (VALUES (DATE '2016-08-01'), (DATE '2016-09-01'), (DATE '2016-10-01'), (DATE '2016-11-01')) m(month)"""


def _matrix(root, item_sql):
    """Dense users x months by items matrix (rows sorted by uid, month)."""
    con = duckdb.connect()
    long = con.execute(item_sql.replace("{root}", root)).df()
    spine = con.execute(SPINE.replace("{root}", root)).df()
    wide = long.pivot_table(index=["uid", "month"], columns="item", values="v", aggfunc="sum", fill_value=0)
    full = spine.set_index(["uid", "month"]).join(wide, how="left").fillna(0).sort_index()
    return full.index, full.to_numpy(dtype=float)


def _expected(m, k):
    _, _, vt = np.linalg.svd(m, full_matrices=False)
    out = []
    for j in range(k):
        v = vt[j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append(m @ v)
    return out


CATEGORY = f"""SELECT uid, CAST(date_trunc('month', ts) AS DATE) AS month, cate_id AS item, coalesce(qty, 0) AS v FROM (
  SELECT uid, cate_id, qty, {PARSE.replace('COL', 'buy_time')} AS ts FROM read_parquet('{{root}}/purchases.parquet'))
  WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01' AND cate_id IS NOT NULL
    AND uid IN (SELECT uid FROM read_parquet('{{root}}/users.parquet'))"""
CLICK = f"""SELECT uid, CAST(date_trunc('month', ts) AS DATE) AS month, pid * 100 + param AS item, 1 AS v FROM (
  SELECT uid, pid, param, {PARSE.replace('COL', 'click_time')} AS ts FROM read_parquet('{{root}}/click_log.parquet'))
  WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01' AND pid IS NOT NULL AND param IS NOT NULL
    AND uid IN (SELECT uid FROM read_parquet('{{root}}/users.parquet'))"""
WEEKDAY = f"""SELECT uid, CAST(date_trunc('month', ts) AS DATE) AS month, 'a' || (isodow(ts) - 1) AS item, coalesce(pow(5, loan_amount) - 1, 0) AS v FROM (
  SELECT uid, loan_amount, {PARSE.replace('COL', 'loan_time')} AS ts FROM read_parquet('{{root}}/loans.parquet'))
  WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01' AND uid IN (SELECT uid FROM read_parquet('{{root}}/users.parquet'))
  UNION ALL
  SELECT uid, CAST(date_trunc('month', ts) AS DATE), 'c' || (isodow(ts) - 1), 1 FROM (
  SELECT uid, {PARSE.replace('COL', 'loan_time')} AS ts FROM read_parquet('{{root}}/loans.parquet'))
  WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01' AND uid IN (SELECT uid FROM read_parquet('{{root}}/users.parquet'))"""


@pytest.mark.parametrize(
    "job,sql,prefix",
    [
        ("build_category_svd_block", CATEGORY, "cate_"),
        ("build_click_svd_block", CLICK, "pid_param_"),
        ("build_weekday_svd_block", WEEKDAY, "dow_"),
    ],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_block_matches_numpy(spark, data_dir, job, sql, prefix, which):
    root = f"{data_dir}/{which}"
    index, m = _matrix(root, sql)
    got = getattr(jobs, job)(spark, root).toPandas().sort_values(["uid", "month"])
    assert len(got) == len(index)
    scale = max(1.0, float(np.abs(m).max()))
    for j, exp in enumerate(_expected(m, 3)):
        assert np.max(np.abs(got[f"{prefix}{j}"].to_numpy() - exp)) <= 1e-7 * scale * max(1.0, np.abs(exp).max())
