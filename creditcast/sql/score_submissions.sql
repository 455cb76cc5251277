WITH december AS (
  SELECT uid, sum(coalesce(pow(5, loan_amount) - 1, 0)) AS x
  FROM (SELECT * FROM loans UNION ALL SELECT * FROM later_loans)
  WHERE regexp_full_match(loan_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
    AND date_trunc('month', try_cast(loan_time AS TIMESTAMP)) = DATE '2016-12-01'
  GROUP BY uid
),
truth AS (
  SELECT u.uid, CASE WHEN coalesce(x, 0) <= 0 THEN 0 ELSE log(x + 1) / log(5) END AS real FROM users u LEFT JOIN december USING (uid)
),
preds AS (
  SELECT DISTINCT model, uid, target FROM model_scores WHERE month = DATE '2016-11-01' AND uid IN (SELECT uid FROM users)
),
covered AS (
  SELECT uid FROM preds WHERE target IS NOT NULL GROUP BY uid HAVING count(*) = (SELECT count(DISTINCT model) FROM preds)
),
kept AS (SELECT * FROM preds WHERE uid IN (SELECT uid FROM covered)),
all_models AS (
  SELECT * FROM kept
  UNION ALL
  SELECT 'blend', uid, greatest(sum(CASE model WHEN 'm_leafwise' THEN 0.2 ELSE 0.8 END * target), 0)
  FROM kept WHERE model IN ('m_leafwise', 'm_boost_a') GROUP BY uid
),
scored AS (
  SELECT model, count(*) AS n_users, sqrt(avg((target - real) * (target - real))) AS rmse
  FROM all_models JOIN truth USING (uid) GROUP BY model
)
SELECT *, CAST(rank() OVER (ORDER BY rmse) AS INTEGER) AS position FROM scored
