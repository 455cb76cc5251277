WITH {common},
top AS (SELECT uid FROM loans GROUP BY uid ORDER BY count(*) DESC, uid LIMIT 1)
SELECT uid, ts AS loan_time, CAST(date_trunc('month', ts) AS DATE) AS month, amt AS loan_amount, plannum
FROM l_all WHERE uid = (SELECT uid FROM top)
