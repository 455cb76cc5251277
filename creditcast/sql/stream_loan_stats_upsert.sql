WITH {common}
SELECT uid, month, sum(coalesce(amt, 0)) AS loan_amount, count(*) AS loan_count,
       CAST(coalesce(sum(plannum), 0) AS BIGINT) AS plannum
FROM l GROUP BY uid, month
