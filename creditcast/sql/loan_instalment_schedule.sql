WITH {common},
q AS (SELECT uid, month AS loan_month, plannum, amt FROM l WHERE amt IS NOT NULL AND plannum >= 1),
x AS (
  SELECT q.*, k.k FROM q,
  LATERAL (SELECT unnest(range(0, least(q.plannum, (2016 - year(q.loan_month)) * 12 + 11 - month(q.loan_month)) + 1)) AS k) k
)
SELECT uid, loan_month, CAST(loan_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month, CAST(k AS INTEGER) AS k,
       plannum, amt AS loan_amount,
       CASE WHEN k >= 1 AND k <= plannum THEN amt / plannum ELSE 0 END AS lmp_pay,
       CASE WHEN k = 0 THEN amt WHEN k < plannum THEN (plannum - k) * (amt / plannum) ELSE 0 END AS lmp_reste
FROM x
