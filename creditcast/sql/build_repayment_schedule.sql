WITH {common},
q AS (SELECT uid, month AS loan_month, plannum AS n, amt FROM l WHERE amt IS NOT NULL AND plannum >= 1),
sched AS (
  SELECT q.uid, CAST(q.loan_month + to_months(CAST(k.k AS INTEGER)) AS DATE) AS month,
         CASE WHEN k.k >= 1 AND k.k <= q.n THEN q.amt / q.n ELSE 0 END AS pay,
         CASE WHEN k.k = 0 THEN q.amt WHEN k.k < q.n THEN (q.n - k.k) * (q.amt / q.n) ELSE 0 END AS reste
  FROM q, LATERAL (SELECT unnest(range(0, least(q.n, (2016 - year(q.loan_month)) * 12 + 11 - month(q.loan_month)) + 1)) AS k) k
),
pay AS (SELECT uid, month, sum(pay) AS lmp_pay, sum(reste) AS lmp_reste FROM sched GROUP BY uid, month),
hp AS (
  SELECT b.uid, b.month, p.age, p.sex, p."limit",
         year(p.active_date) - 2015 AS active_year, month(p.active_date) AS active_month,
         (2016 - year(p.active_date)) * 12 + month(b.month) - month(p.active_date) AS actived_months,
         b.consume_amount_cum, b.loan_amount_cum, b.loan_amount, b.click_count_cum, b.click_count,
         coalesce(pay.lmp_reste, 0) AS lmp_reste, coalesce(pay.lmp_pay, 0) AS lmp_pay
  FROM backfilled b JOIN panel p ON p.uid = b.uid AND p.month = b.month
  LEFT JOIN pay ON pay.uid = b.uid AND pay.month = b.month
),
ids AS (SELECT DISTINCT uid FROM loans)
SELECT ids.uid, coalesce(sum(CASE WHEN month = DATE '2016-08-01' THEN pay END), 0) AS "8_lmp_pay", coalesce(sum(CASE WHEN month = DATE '2016-08-01' THEN reste END), 0) AS "8_lmp_reste", coalesce(sum(CASE WHEN month = DATE '2016-09-01' THEN pay END), 0) AS "9_lmp_pay", coalesce(sum(CASE WHEN month = DATE '2016-09-01' THEN reste END), 0) AS "9_lmp_reste", coalesce(sum(CASE WHEN month = DATE '2016-10-01' THEN pay END), 0) AS "10_lmp_pay", coalesce(sum(CASE WHEN month = DATE '2016-10-01' THEN reste END), 0) AS "10_lmp_reste", coalesce(sum(CASE WHEN month = DATE '2016-11-01' THEN pay END), 0) AS "11_lmp_pay", coalesce(sum(CASE WHEN month = DATE '2016-11-01' THEN reste END), 0) AS "11_lmp_reste"
FROM ids LEFT JOIN sched ON sched.uid = ids.uid GROUP BY ids.uid
