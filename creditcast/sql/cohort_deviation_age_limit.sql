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
s AS (SELECT month, "age", "limit", avg("consume_amount_cum") AS "avg_al_consume_amount_cum", median("consume_amount_cum") AS "median_al_consume_amount_cum", avg("loan_amount_cum") AS "avg_al_loan_amount_cum", median("loan_amount_cum") AS "median_al_loan_amount_cum", avg("loan_amount") AS "avg_al_loan_amount", median("loan_amount") AS "median_al_loan_amount", avg("click_count_cum") AS "avg_al_click_count_cum", median("click_count_cum") AS "median_al_click_count_cum", avg("click_count") AS "avg_al_click_count", median("click_count") AS "median_al_click_count", avg("limit") AS "avg_al_limit", median("limit") AS "median_al_limit", avg("actived_months") AS "avg_al_actived_months", median("actived_months") AS "median_al_actived_months", avg("lmp_reste") AS "avg_al_lmp_reste", median("lmp_reste") AS "median_al_lmp_reste", avg("lmp_pay") AS "avg_al_lmp_pay", median("lmp_pay") AS "median_al_lmp_pay" FROM hp GROUP BY month, "age", "limit")
SELECT h.uid, h.month, h."age", h."limit", h."consume_amount_cum", s."avg_al_consume_amount_cum", s."median_al_consume_amount_cum", CASE WHEN s."avg_al_consume_amount_cum" <> 0 THEN (h."consume_amount_cum" - s."avg_al_consume_amount_cum") / s."avg_al_consume_amount_cum" END AS "dev_al_consume_amount_cum", CASE WHEN s."median_al_consume_amount_cum" = 0 THEN 0 ELSE (h."consume_amount_cum" - s."median_al_consume_amount_cum") / s."median_al_consume_amount_cum" END AS "dev_al_median_consume_amount_cum", h."loan_amount_cum", s."avg_al_loan_amount_cum", s."median_al_loan_amount_cum", CASE WHEN s."avg_al_loan_amount_cum" <> 0 THEN (h."loan_amount_cum" - s."avg_al_loan_amount_cum") / s."avg_al_loan_amount_cum" END AS "dev_al_loan_amount_cum", CASE WHEN s."median_al_loan_amount_cum" = 0 THEN 0 ELSE (h."loan_amount_cum" - s."median_al_loan_amount_cum") / s."median_al_loan_amount_cum" END AS "dev_al_median_loan_amount_cum", h."loan_amount", s."avg_al_loan_amount", s."median_al_loan_amount", CASE WHEN s."avg_al_loan_amount" <> 0 THEN (h."loan_amount" - s."avg_al_loan_amount") / s."avg_al_loan_amount" END AS "dev_al_loan_amount", CASE WHEN s."median_al_loan_amount" = 0 THEN 0 ELSE (h."loan_amount" - s."median_al_loan_amount") / s."median_al_loan_amount" END AS "dev_al_median_loan_amount", h."click_count_cum", s."avg_al_click_count_cum", s."median_al_click_count_cum", CASE WHEN s."avg_al_click_count_cum" <> 0 THEN (h."click_count_cum" - s."avg_al_click_count_cum") / s."avg_al_click_count_cum" END AS "dev_al_click_count_cum", CASE WHEN s."median_al_click_count_cum" = 0 THEN 0 ELSE (h."click_count_cum" - s."median_al_click_count_cum") / s."median_al_click_count_cum" END AS "dev_al_median_click_count_cum", h."click_count", s."avg_al_click_count", s."median_al_click_count", CASE WHEN s."avg_al_click_count" <> 0 THEN (h."click_count" - s."avg_al_click_count") / s."avg_al_click_count" END AS "dev_al_click_count", CASE WHEN s."median_al_click_count" = 0 THEN 0 ELSE (h."click_count" - s."median_al_click_count") / s."median_al_click_count" END AS "dev_al_median_click_count", s."avg_al_limit", s."median_al_limit", CASE WHEN s."avg_al_limit" <> 0 THEN (h."limit" - s."avg_al_limit") / s."avg_al_limit" END AS "dev_al_limit", CASE WHEN s."median_al_limit" = 0 THEN 0 ELSE (h."limit" - s."median_al_limit") / s."median_al_limit" END AS "dev_al_median_limit", h."actived_months", s."avg_al_actived_months", s."median_al_actived_months", CASE WHEN s."avg_al_actived_months" <> 0 THEN (h."actived_months" - s."avg_al_actived_months") / s."avg_al_actived_months" END AS "dev_al_actived_months", CASE WHEN s."median_al_actived_months" = 0 THEN 0 ELSE (h."actived_months" - s."median_al_actived_months") / s."median_al_actived_months" END AS "dev_al_median_actived_months", h."lmp_reste", s."avg_al_lmp_reste", s."median_al_lmp_reste", CASE WHEN s."avg_al_lmp_reste" <> 0 THEN (h."lmp_reste" - s."avg_al_lmp_reste") / s."avg_al_lmp_reste" END AS "dev_al_lmp_reste", CASE WHEN s."median_al_lmp_reste" = 0 THEN 0 ELSE (h."lmp_reste" - s."median_al_lmp_reste") / s."median_al_lmp_reste" END AS "dev_al_median_lmp_reste", h."lmp_pay", s."avg_al_lmp_pay", s."median_al_lmp_pay", CASE WHEN s."avg_al_lmp_pay" <> 0 THEN (h."lmp_pay" - s."avg_al_lmp_pay") / s."avg_al_lmp_pay" END AS "dev_al_lmp_pay", CASE WHEN s."median_al_lmp_pay" = 0 THEN 0 ELSE (h."lmp_pay" - s."median_al_lmp_pay") / s."median_al_lmp_pay" END AS "dev_al_median_lmp_pay"
FROM hp h JOIN s ON s.month = h.month AND s."age" IS NOT DISTINCT FROM h."age" AND s."limit" IS NOT DISTINCT FROM h."limit"
