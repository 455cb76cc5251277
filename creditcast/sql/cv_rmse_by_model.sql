WITH {common},
truth AS (
  SELECT uid, month, CASE WHEN t <= 0 THEN 0 ELSE log(t + 1) / log(5) END AS real FROM (
    SELECT uid, month, lead(loan_amount) OVER (PARTITION BY uid ORDER BY month) AS t FROM panel)
  WHERE month < DATE '2016-11-01'
),
oof AS (
  SELECT s.model, s.fold, s.target, t.real FROM model_scores s JOIN truth t ON t.uid = s.uid AND t.month = s.month
  WHERE s.month BETWEEN DATE '2016-08-01' AND DATE '2016-10-01' AND s.fold IS NOT NULL AND s.target IS NOT NULL
),
f AS (SELECT model, fold, count(*) AS n, sqrt(avg((target - real) * (target - real))) AS rmse FROM oof GROUP BY model, fold)
SELECT model, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS INTEGER) AS n_folds, avg(rmse) AS cv_rmse FROM f GROUP BY model
