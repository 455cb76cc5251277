WITH {common},
f AS (SELECT uid, month, loan_amount, "limit", CASE WHEN loan_amount > "limit" THEN 1 ELSE 0 END AS flag FROM panel)
SELECT uid, month, loan_amount, "limit", flag AS limit_get_promoted,
       max(flag) OVER (PARTITION BY uid ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS limit_get_promoted_ever,
       coalesce(max(CASE WHEN month = DATE '2016-08-01' THEN flag END) OVER (PARTITION BY uid), 0) AS ever_first_month
FROM f
