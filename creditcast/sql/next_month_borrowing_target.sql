WITH {common}
SELECT uid, month, loan_amount,
       coalesce(sum(loan_amount) OVER (PARTITION BY uid ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS loan_amount_cum,
       CASE WHEN loan_amount > "limit" THEN 1 ELSE 0 END AS limit_get_promoted,
       lead(loan_amount) OVER (PARTITION BY uid ORDER BY month) AS target
FROM panel
