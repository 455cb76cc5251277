WITH {common},
truth AS (
  SELECT uid, month, CASE WHEN t <= 0 THEN 0 ELSE log(t + 1) / log(5) END AS real FROM (
    SELECT uid, month, lead(loan_amount) OVER (PARTITION BY uid ORDER BY month) AS t FROM panel)
  WHERE month < DATE '2016-11-01'
)
SELECT s.model, s.uid, s.month, s.fold, s.target AS predict, t.real, abs(s.target - t.real) AS mae
FROM model_scores s JOIN truth t ON t.uid = s.uid AND t.month = s.month
WHERE s.month BETWEEN DATE '2016-08-01' AND DATE '2016-10-01' AND s.fold IS NOT NULL
