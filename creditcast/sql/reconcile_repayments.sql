WITH {common},
due AS (
  SELECT uid, CAST(l.month + to_months(CAST(k AS INTEGER)) AS DATE) AS month, amt / plannum AS due
  FROM l, range(1, 4) t(k) WHERE amt IS NOT NULL AND plannum >= 1 AND k <= plannum
),
booked AS (
  SELECT uid, CAST(try_cast(due_month || '-01' AS DATE) AS DATE) AS month,
         coalesce(pow(5, amount) - 1, 0) AS amount, lower(trim(status)) AS status
  FROM repayments WHERE lower(trim(status)) IN ('paid', 'late')
),
both_sides AS (
  SELECT uid, month, due, 0 AS paid, 0 AS late FROM due
  UNION ALL
  SELECT uid, month, 0, CASE WHEN status = 'paid' THEN amount ELSE 0 END, CASE WHEN status = 'late' THEN amount ELSE 0 END FROM booked
),
sums AS (
  SELECT uid, month, sum(due) AS due, sum(paid) AS paid, sum(late) AS late FROM both_sides
  WHERE month BETWEEN DATE '2016-09-01' AND DATE '2016-11-01' GROUP BY uid, month
)
SELECT *, CASE WHEN abs(paid + late - due) < 0.5 THEN 'matched' WHEN paid + late < due THEN 'short' ELSE 'over' END AS outcome
FROM sums
