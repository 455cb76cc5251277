WITH {common},
modes AS (
  SELECT uid, month, plannum AS pln,
         row_number() OVER (PARTITION BY uid, month ORDER BY count(*) DESC, plannum) AS rn
  FROM l WHERE plannum IS NOT NULL GROUP BY uid, month, plannum
)
SELECT l.uid, l.month, sum(coalesce(amt, 0)) AS loan_amount, count(*) AS loan_count,
       CAST(coalesce(sum(plannum), 0) AS BIGINT) AS plannum,
       median(coalesce(amt, 0)) AS loan_amount_median,
       CAST(median(plannum) AS DOUBLE) AS plannum_median,
       any_value(m.pln) AS pln
FROM l LEFT JOIN modes m ON m.uid = l.uid AND m.month = l.month AND m.rn = 1
GROUP BY l.uid, l.month
