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
lstat AS (
  SELECT uid, month, median(coalesce(amt, 0)) AS loan_amount_median, CAST(median(plannum) AS DOUBLE) AS plannum_median
  FROM l GROUP BY uid, month
),
modes AS (
  SELECT uid, month, plannum AS pln, row_number() OVER (PARTITION BY uid, month ORDER BY count(*) DESC, plannum) AS rn
  FROM l WHERE plannum IS NOT NULL GROUP BY uid, month, plannum
),
tt_base AS (
  SELECT hp.*, p.active_date, isodow(p.active_date) - 1 AS active_day_of_week,
         b.consume_count, b.loan_count, b.plannum, b.consume_count_cum, b.loan_count_cum, b.plannum_cum,
         p.consume_amount,
         CAST(coalesce(m.pln, 0) AS INTEGER) AS pln, coalesce(ls.loan_amount_median, 0) AS loan_amount_median,
         coalesce(ls.plannum_median, 0) AS plannum_median,
         CASE WHEN hp.loan_amount > hp."limit" THEN 1 ELSE 0 END AS limit_get_promoted,
         sum(p.consume_count) OVER (PARTITION BY hp.uid) AS consume_counts_sum,
         sum(p.consume_amount) OVER (PARTITION BY hp.uid) AS consume_amounts_sum,
         sum(p.click_count) OVER (PARTITION BY hp.uid) AS click_counts_sum,
         lead(hp.loan_amount) OVER (PARTITION BY hp.uid ORDER BY hp.month) AS target
  FROM hp JOIN backfilled b ON b.uid = hp.uid AND b.month = hp.month
  JOIN panel p ON p.uid = hp.uid AND p.month = hp.month
  LEFT JOIN lstat ls ON ls.uid = hp.uid AND ls.month = hp.month
  LEFT JOIN modes m ON m.uid = hp.uid AND m.month = hp.month AND m.rn = 1
),
f2 AS (
  SELECT *, max(limit_get_promoted) OVER (PARTITION BY uid ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS limit_get_promoted_ever
  FROM tt_base
),
s0 AS (SELECT month, "age", "sex", avg("consume_amount_cum") AS "avg_consume_amount_cum", median("consume_amount_cum") AS "median_consume_amount_cum", avg("loan_amount_cum") AS "avg_loan_amount_cum", median("loan_amount_cum") AS "median_loan_amount_cum", avg("loan_amount") AS "avg_loan_amount", median("loan_amount") AS "median_loan_amount", avg("click_count_cum") AS "avg_click_count_cum", median("click_count_cum") AS "median_click_count_cum", avg("click_count") AS "avg_click_count", median("click_count") AS "median_click_count", avg("limit") AS "avg_limit", median("limit") AS "median_limit", avg("actived_months") AS "avg_actived_months", median("actived_months") AS "median_actived_months", avg("lmp_reste") AS "avg_lmp_reste", median("lmp_reste") AS "median_lmp_reste", avg("lmp_pay") AS "avg_lmp_pay", median("lmp_pay") AS "median_lmp_pay" FROM f2 GROUP BY month, "age", "sex"),
s1 AS (SELECT month, "sex", "limit", avg("consume_amount_cum") AS "avg_sl_consume_amount_cum", median("consume_amount_cum") AS "median_sl_consume_amount_cum", avg("loan_amount_cum") AS "avg_sl_loan_amount_cum", median("loan_amount_cum") AS "median_sl_loan_amount_cum", avg("loan_amount") AS "avg_sl_loan_amount", median("loan_amount") AS "median_sl_loan_amount", avg("click_count_cum") AS "avg_sl_click_count_cum", median("click_count_cum") AS "median_sl_click_count_cum", avg("click_count") AS "avg_sl_click_count", median("click_count") AS "median_sl_click_count", avg("limit") AS "avg_sl_limit", median("limit") AS "median_sl_limit", avg("actived_months") AS "avg_sl_actived_months", median("actived_months") AS "median_sl_actived_months", avg("lmp_reste") AS "avg_sl_lmp_reste", median("lmp_reste") AS "median_sl_lmp_reste", avg("lmp_pay") AS "avg_sl_lmp_pay", median("lmp_pay") AS "median_sl_lmp_pay" FROM f2 GROUP BY month, "sex", "limit"),
s2 AS (SELECT month, "age", "sex", "limit", avg("consume_amount_cum") AS "avg_three_consume_amount_cum", median("consume_amount_cum") AS "median_three_consume_amount_cum", avg("loan_amount_cum") AS "avg_three_loan_amount_cum", median("loan_amount_cum") AS "median_three_loan_amount_cum", avg("loan_amount") AS "avg_three_loan_amount", median("loan_amount") AS "median_three_loan_amount", avg("click_count_cum") AS "avg_three_click_count_cum", median("click_count_cum") AS "median_three_click_count_cum", avg("click_count") AS "avg_three_click_count", median("click_count") AS "median_three_click_count", avg("limit") AS "avg_three_limit", median("limit") AS "median_three_limit", avg("actived_months") AS "avg_three_actived_months", median("actived_months") AS "median_three_actived_months", avg("lmp_reste") AS "avg_three_lmp_reste", median("lmp_reste") AS "median_three_lmp_reste", avg("lmp_pay") AS "avg_three_lmp_pay", median("lmp_pay") AS "median_three_lmp_pay" FROM f2 GROUP BY month, "age", "sex", "limit"),
s3 AS (SELECT month, "active_year", "active_month", avg("consume_amount_cum") AS "avg_date_consume_amount_cum", median("consume_amount_cum") AS "median_date_consume_amount_cum", avg("loan_amount_cum") AS "avg_date_loan_amount_cum", median("loan_amount_cum") AS "median_date_loan_amount_cum", avg("loan_amount") AS "avg_date_loan_amount", median("loan_amount") AS "median_date_loan_amount", avg("click_count_cum") AS "avg_date_click_count_cum", median("click_count_cum") AS "median_date_click_count_cum", avg("click_count") AS "avg_date_click_count", median("click_count") AS "median_date_click_count", avg("limit") AS "avg_date_limit", median("limit") AS "median_date_limit", avg("actived_months") AS "avg_date_actived_months", median("actived_months") AS "median_date_actived_months", avg("lmp_reste") AS "avg_date_lmp_reste", median("lmp_reste") AS "median_date_lmp_reste", avg("lmp_pay") AS "avg_date_lmp_pay", median("lmp_pay") AS "median_date_lmp_pay" FROM f2 GROUP BY month, "active_year", "active_month")
SELECT t."uid", t."age", t."sex", t."active_date", t."limit", t."active_month", t."active_year", t."active_day_of_week", t."consume_amount", t."consume_count", t."loan_amount", t."loan_count", t."plannum", t."pln", t."loan_amount_median", t."plannum_median", t."click_count", t."lmp_pay", t."lmp_reste", t."limit_get_promoted", t."limit_get_promoted_ever", t."consume_count_cum", t."consume_amount_cum", t."loan_amount_cum", t."loan_count_cum", t."click_count_cum", t."plannum_cum", t."actived_months", t."consume_counts_sum", t."consume_amounts_sum", t."click_counts_sum", t."target", coalesce(t."loan_count" / nullif(t."plannum", 0), 0) AS "lc_per_plannum", coalesce(t."loan_amount" / nullif(t."loan_count", 0), 0) AS "lm_per_loan", coalesce(t."loan_amount" / nullif(t."plannum", 0), 0) AS "lm_per_plan", coalesce(t."consume_amount" / nullif(t."consume_count", 0), 0) AS "cm_per_cc", coalesce(t."loan_count_cum" / nullif(t."plannum_cum", 0), 0) AS "lc_cum_per_plannum_cum", coalesce(t."loan_amount_cum" / nullif(t."loan_count_cum", 0), 0) AS "lm_cum_per_loan_cum", coalesce(t."loan_amount_cum" / nullif(t."plannum_cum", 0), 0) AS "lm_cum_per_plan_cum", coalesce(t."consume_amount_cum" / nullif(t."consume_count_cum", 0), 0) AS "cm_cum_per_cc_cum", s0."avg_consume_amount_cum", s0."median_consume_amount_cum", CASE WHEN s0."avg_consume_amount_cum" <> 0 THEN (t."consume_amount_cum" - s0."avg_consume_amount_cum") / s0."avg_consume_amount_cum" END AS "dev_consume_amount_cum", CASE WHEN s0."median_consume_amount_cum" = 0 THEN 0 ELSE (t."consume_amount_cum" - s0."median_consume_amount_cum") / s0."median_consume_amount_cum" END AS "dev_median_consume_amount_cum", s0."avg_loan_amount_cum", s0."median_loan_amount_cum", CASE WHEN s0."avg_loan_amount_cum" <> 0 THEN (t."loan_amount_cum" - s0."avg_loan_amount_cum") / s0."avg_loan_amount_cum" END AS "dev_loan_amount_cum", CASE WHEN s0."median_loan_amount_cum" = 0 THEN 0 ELSE (t."loan_amount_cum" - s0."median_loan_amount_cum") / s0."median_loan_amount_cum" END AS "dev_median_loan_amount_cum", s0."avg_loan_amount", s0."median_loan_amount", CASE WHEN s0."avg_loan_amount" <> 0 THEN (t."loan_amount" - s0."avg_loan_amount") / s0."avg_loan_amount" END AS "dev_loan_amount", CASE WHEN s0."median_loan_amount" = 0 THEN 0 ELSE (t."loan_amount" - s0."median_loan_amount") / s0."median_loan_amount" END AS "dev_median_loan_amount", s0."avg_click_count_cum", s0."median_click_count_cum", CASE WHEN s0."avg_click_count_cum" <> 0 THEN (t."click_count_cum" - s0."avg_click_count_cum") / s0."avg_click_count_cum" END AS "dev_click_count_cum", CASE WHEN s0."median_click_count_cum" = 0 THEN 0 ELSE (t."click_count_cum" - s0."median_click_count_cum") / s0."median_click_count_cum" END AS "dev_median_click_count_cum", s0."avg_click_count", s0."median_click_count", CASE WHEN s0."avg_click_count" <> 0 THEN (t."click_count" - s0."avg_click_count") / s0."avg_click_count" END AS "dev_click_count", CASE WHEN s0."median_click_count" = 0 THEN 0 ELSE (t."click_count" - s0."median_click_count") / s0."median_click_count" END AS "dev_median_click_count", s0."avg_limit", s0."median_limit", CASE WHEN s0."avg_limit" <> 0 THEN (t."limit" - s0."avg_limit") / s0."avg_limit" END AS "dev_limit", CASE WHEN s0."median_limit" = 0 THEN 0 ELSE (t."limit" - s0."median_limit") / s0."median_limit" END AS "dev_median_limit", s0."avg_actived_months", s0."median_actived_months", CASE WHEN s0."avg_actived_months" <> 0 THEN (t."actived_months" - s0."avg_actived_months") / s0."avg_actived_months" END AS "dev_actived_months", CASE WHEN s0."median_actived_months" = 0 THEN 0 ELSE (t."actived_months" - s0."median_actived_months") / s0."median_actived_months" END AS "dev_median_actived_months", s0."avg_lmp_reste", s0."median_lmp_reste", CASE WHEN s0."avg_lmp_reste" <> 0 THEN (t."lmp_reste" - s0."avg_lmp_reste") / s0."avg_lmp_reste" END AS "dev_lmp_reste", CASE WHEN s0."median_lmp_reste" = 0 THEN 0 ELSE (t."lmp_reste" - s0."median_lmp_reste") / s0."median_lmp_reste" END AS "dev_median_lmp_reste", s0."avg_lmp_pay", s0."median_lmp_pay", CASE WHEN s0."avg_lmp_pay" <> 0 THEN (t."lmp_pay" - s0."avg_lmp_pay") / s0."avg_lmp_pay" END AS "dev_lmp_pay", CASE WHEN s0."median_lmp_pay" = 0 THEN 0 ELSE (t."lmp_pay" - s0."median_lmp_pay") / s0."median_lmp_pay" END AS "dev_median_lmp_pay", s1."avg_sl_consume_amount_cum", s1."median_sl_consume_amount_cum", CASE WHEN s1."avg_sl_consume_amount_cum" <> 0 THEN (t."consume_amount_cum" - s1."avg_sl_consume_amount_cum") / s1."avg_sl_consume_amount_cum" END AS "dev_sl_consume_amount_cum", CASE WHEN s1."median_sl_consume_amount_cum" = 0 THEN 0 ELSE (t."consume_amount_cum" - s1."median_sl_consume_amount_cum") / s1."median_sl_consume_amount_cum" END AS "dev_sl_median_consume_amount_cum", s1."avg_sl_loan_amount_cum", s1."median_sl_loan_amount_cum", CASE WHEN s1."avg_sl_loan_amount_cum" <> 0 THEN (t."loan_amount_cum" - s1."avg_sl_loan_amount_cum") / s1."avg_sl_loan_amount_cum" END AS "dev_sl_loan_amount_cum", CASE WHEN s1."median_sl_loan_amount_cum" = 0 THEN 0 ELSE (t."loan_amount_cum" - s1."median_sl_loan_amount_cum") / s1."median_sl_loan_amount_cum" END AS "dev_sl_median_loan_amount_cum", s1."avg_sl_loan_amount", s1."median_sl_loan_amount", CASE WHEN s1."avg_sl_loan_amount" <> 0 THEN (t."loan_amount" - s1."avg_sl_loan_amount") / s1."avg_sl_loan_amount" END AS "dev_sl_loan_amount", CASE WHEN s1."median_sl_loan_amount" = 0 THEN 0 ELSE (t."loan_amount" - s1."median_sl_loan_amount") / s1."median_sl_loan_amount" END AS "dev_sl_median_loan_amount", s1."avg_sl_click_count_cum", s1."median_sl_click_count_cum", CASE WHEN s1."avg_sl_click_count_cum" <> 0 THEN (t."click_count_cum" - s1."avg_sl_click_count_cum") / s1."avg_sl_click_count_cum" END AS "dev_sl_click_count_cum", CASE WHEN s1."median_sl_click_count_cum" = 0 THEN 0 ELSE (t."click_count_cum" - s1."median_sl_click_count_cum") / s1."median_sl_click_count_cum" END AS "dev_sl_median_click_count_cum", s1."avg_sl_click_count", s1."median_sl_click_count", CASE WHEN s1."avg_sl_click_count" <> 0 THEN (t."click_count" - s1."avg_sl_click_count") / s1."avg_sl_click_count" END AS "dev_sl_click_count", CASE WHEN s1."median_sl_click_count" = 0 THEN 0 ELSE (t."click_count" - s1."median_sl_click_count") / s1."median_sl_click_count" END AS "dev_sl_median_click_count", s1."avg_sl_limit", s1."median_sl_limit", CASE WHEN s1."avg_sl_limit" <> 0 THEN (t."limit" - s1."avg_sl_limit") / s1."avg_sl_limit" END AS "dev_sl_limit", CASE WHEN s1."median_sl_limit" = 0 THEN 0 ELSE (t."limit" - s1."median_sl_limit") / s1."median_sl_limit" END AS "dev_sl_median_limit", s1."avg_sl_actived_months", s1."median_sl_actived_months", CASE WHEN s1."avg_sl_actived_months" <> 0 THEN (t."actived_months" - s1."avg_sl_actived_months") / s1."avg_sl_actived_months" END AS "dev_sl_actived_months", CASE WHEN s1."median_sl_actived_months" = 0 THEN 0 ELSE (t."actived_months" - s1."median_sl_actived_months") / s1."median_sl_actived_months" END AS "dev_sl_median_actived_months", s1."avg_sl_lmp_reste", s1."median_sl_lmp_reste", CASE WHEN s1."avg_sl_lmp_reste" <> 0 THEN (t."lmp_reste" - s1."avg_sl_lmp_reste") / s1."avg_sl_lmp_reste" END AS "dev_sl_lmp_reste", CASE WHEN s1."median_sl_lmp_reste" = 0 THEN 0 ELSE (t."lmp_reste" - s1."median_sl_lmp_reste") / s1."median_sl_lmp_reste" END AS "dev_sl_median_lmp_reste", s1."avg_sl_lmp_pay", s1."median_sl_lmp_pay", CASE WHEN s1."avg_sl_lmp_pay" <> 0 THEN (t."lmp_pay" - s1."avg_sl_lmp_pay") / s1."avg_sl_lmp_pay" END AS "dev_sl_lmp_pay", CASE WHEN s1."median_sl_lmp_pay" = 0 THEN 0 ELSE (t."lmp_pay" - s1."median_sl_lmp_pay") / s1."median_sl_lmp_pay" END AS "dev_sl_median_lmp_pay", s2."avg_three_consume_amount_cum", s2."median_three_consume_amount_cum", CASE WHEN s2."avg_three_consume_amount_cum" <> 0 THEN (t."consume_amount_cum" - s2."avg_three_consume_amount_cum") / s2."avg_three_consume_amount_cum" END AS "dev_three_consume_amount_cum", CASE WHEN s2."median_three_consume_amount_cum" = 0 THEN 0 ELSE (t."consume_amount_cum" - s2."median_three_consume_amount_cum") / s2."median_three_consume_amount_cum" END AS "dev_three_median_consume_amount_cum", s2."avg_three_loan_amount_cum", s2."median_three_loan_amount_cum", CASE WHEN s2."avg_three_loan_amount_cum" <> 0 THEN (t."loan_amount_cum" - s2."avg_three_loan_amount_cum") / s2."avg_three_loan_amount_cum" END AS "dev_three_loan_amount_cum", CASE WHEN s2."median_three_loan_amount_cum" = 0 THEN 0 ELSE (t."loan_amount_cum" - s2."median_three_loan_amount_cum") / s2."median_three_loan_amount_cum" END AS "dev_three_median_loan_amount_cum", s2."avg_three_loan_amount", s2."median_three_loan_amount", CASE WHEN s2."avg_three_loan_amount" <> 0 THEN (t."loan_amount" - s2."avg_three_loan_amount") / s2."avg_three_loan_amount" END AS "dev_three_loan_amount", CASE WHEN s2."median_three_loan_amount" = 0 THEN 0 ELSE (t."loan_amount" - s2."median_three_loan_amount") / s2."median_three_loan_amount" END AS "dev_three_median_loan_amount", s2."avg_three_click_count_cum", s2."median_three_click_count_cum", CASE WHEN s2."avg_three_click_count_cum" <> 0 THEN (t."click_count_cum" - s2."avg_three_click_count_cum") / s2."avg_three_click_count_cum" END AS "dev_three_click_count_cum", CASE WHEN s2."median_three_click_count_cum" = 0 THEN 0 ELSE (t."click_count_cum" - s2."median_three_click_count_cum") / s2."median_three_click_count_cum" END AS "dev_three_median_click_count_cum", s2."avg_three_click_count", s2."median_three_click_count", CASE WHEN s2."avg_three_click_count" <> 0 THEN (t."click_count" - s2."avg_three_click_count") / s2."avg_three_click_count" END AS "dev_three_click_count", CASE WHEN s2."median_three_click_count" = 0 THEN 0 ELSE (t."click_count" - s2."median_three_click_count") / s2."median_three_click_count" END AS "dev_three_median_click_count", s2."avg_three_limit", s2."median_three_limit", CASE WHEN s2."avg_three_limit" <> 0 THEN (t."limit" - s2."avg_three_limit") / s2."avg_three_limit" END AS "dev_three_limit", CASE WHEN s2."median_three_limit" = 0 THEN 0 ELSE (t."limit" - s2."median_three_limit") / s2."median_three_limit" END AS "dev_three_median_limit", s2."avg_three_actived_months", s2."median_three_actived_months", CASE WHEN s2."avg_three_actived_months" <> 0 THEN (t."actived_months" - s2."avg_three_actived_months") / s2."avg_three_actived_months" END AS "dev_three_actived_months", CASE WHEN s2."median_three_actived_months" = 0 THEN 0 ELSE (t."actived_months" - s2."median_three_actived_months") / s2."median_three_actived_months" END AS "dev_three_median_actived_months", s2."avg_three_lmp_reste", s2."median_three_lmp_reste", CASE WHEN s2."avg_three_lmp_reste" <> 0 THEN (t."lmp_reste" - s2."avg_three_lmp_reste") / s2."avg_three_lmp_reste" END AS "dev_three_lmp_reste", CASE WHEN s2."median_three_lmp_reste" = 0 THEN 0 ELSE (t."lmp_reste" - s2."median_three_lmp_reste") / s2."median_three_lmp_reste" END AS "dev_three_median_lmp_reste", s2."avg_three_lmp_pay", s2."median_three_lmp_pay", CASE WHEN s2."avg_three_lmp_pay" <> 0 THEN (t."lmp_pay" - s2."avg_three_lmp_pay") / s2."avg_three_lmp_pay" END AS "dev_three_lmp_pay", CASE WHEN s2."median_three_lmp_pay" = 0 THEN 0 ELSE (t."lmp_pay" - s2."median_three_lmp_pay") / s2."median_three_lmp_pay" END AS "dev_three_median_lmp_pay", s3."avg_date_consume_amount_cum", s3."median_date_consume_amount_cum", CASE WHEN s3."avg_date_consume_amount_cum" <> 0 THEN (t."consume_amount_cum" - s3."avg_date_consume_amount_cum") / s3."avg_date_consume_amount_cum" END AS "dev_date_consume_amount_cum", CASE WHEN s3."median_date_consume_amount_cum" = 0 THEN 0 ELSE (t."consume_amount_cum" - s3."median_date_consume_amount_cum") / s3."median_date_consume_amount_cum" END AS "dev_date_median_consume_amount_cum", s3."avg_date_loan_amount_cum", s3."median_date_loan_amount_cum", CASE WHEN s3."avg_date_loan_amount_cum" <> 0 THEN (t."loan_amount_cum" - s3."avg_date_loan_amount_cum") / s3."avg_date_loan_amount_cum" END AS "dev_date_loan_amount_cum", CASE WHEN s3."median_date_loan_amount_cum" = 0 THEN 0 ELSE (t."loan_amount_cum" - s3."median_date_loan_amount_cum") / s3."median_date_loan_amount_cum" END AS "dev_date_median_loan_amount_cum", s3."avg_date_loan_amount", s3."median_date_loan_amount", CASE WHEN s3."avg_date_loan_amount" <> 0 THEN (t."loan_amount" - s3."avg_date_loan_amount") / s3."avg_date_loan_amount" END AS "dev_date_loan_amount", CASE WHEN s3."median_date_loan_amount" = 0 THEN 0 ELSE (t."loan_amount" - s3."median_date_loan_amount") / s3."median_date_loan_amount" END AS "dev_date_median_loan_amount", s3."avg_date_click_count_cum", s3."median_date_click_count_cum", CASE WHEN s3."avg_date_click_count_cum" <> 0 THEN (t."click_count_cum" - s3."avg_date_click_count_cum") / s3."avg_date_click_count_cum" END AS "dev_date_click_count_cum", CASE WHEN s3."median_date_click_count_cum" = 0 THEN 0 ELSE (t."click_count_cum" - s3."median_date_click_count_cum") / s3."median_date_click_count_cum" END AS "dev_date_median_click_count_cum", s3."avg_date_click_count", s3."median_date_click_count", CASE WHEN s3."avg_date_click_count" <> 0 THEN (t."click_count" - s3."avg_date_click_count") / s3."avg_date_click_count" END AS "dev_date_click_count", CASE WHEN s3."median_date_click_count" = 0 THEN 0 ELSE (t."click_count" - s3."median_date_click_count") / s3."median_date_click_count" END AS "dev_date_median_click_count", s3."avg_date_limit", s3."median_date_limit", CASE WHEN s3."avg_date_limit" <> 0 THEN (t."limit" - s3."avg_date_limit") / s3."avg_date_limit" END AS "dev_date_limit", CASE WHEN s3."median_date_limit" = 0 THEN 0 ELSE (t."limit" - s3."median_date_limit") / s3."median_date_limit" END AS "dev_date_median_limit", s3."avg_date_actived_months", s3."median_date_actived_months", CASE WHEN s3."avg_date_actived_months" <> 0 THEN (t."actived_months" - s3."avg_date_actived_months") / s3."avg_date_actived_months" END AS "dev_date_actived_months", CASE WHEN s3."median_date_actived_months" = 0 THEN 0 ELSE (t."actived_months" - s3."median_date_actived_months") / s3."median_date_actived_months" END AS "dev_date_median_actived_months", s3."avg_date_lmp_reste", s3."median_date_lmp_reste", CASE WHEN s3."avg_date_lmp_reste" <> 0 THEN (t."lmp_reste" - s3."avg_date_lmp_reste") / s3."avg_date_lmp_reste" END AS "dev_date_lmp_reste", CASE WHEN s3."median_date_lmp_reste" = 0 THEN 0 ELSE (t."lmp_reste" - s3."median_date_lmp_reste") / s3."median_date_lmp_reste" END AS "dev_date_median_lmp_reste", s3."avg_date_lmp_pay", s3."median_date_lmp_pay", CASE WHEN s3."avg_date_lmp_pay" <> 0 THEN (t."lmp_pay" - s3."avg_date_lmp_pay") / s3."avg_date_lmp_pay" END AS "dev_date_lmp_pay", CASE WHEN s3."median_date_lmp_pay" = 0 THEN 0 ELSE (t."lmp_pay" - s3."median_date_lmp_pay") / s3."median_date_lmp_pay" END AS "dev_date_median_lmp_pay", t.month
FROM f2 t
JOIN s0 ON s0.month = t.month AND s0."age" IS NOT DISTINCT FROM t."age" AND s0."sex" IS NOT DISTINCT FROM t."sex"
JOIN s1 ON s1.month = t.month AND s1."sex" IS NOT DISTINCT FROM t."sex" AND s1."limit" IS NOT DISTINCT FROM t."limit"
JOIN s2 ON s2.month = t.month AND s2."age" IS NOT DISTINCT FROM t."age" AND s2."sex" IS NOT DISTINCT FROM t."sex" AND s2."limit" IS NOT DISTINCT FROM t."limit"
JOIN s3 ON s3.month = t.month AND s3."active_year" IS NOT DISTINCT FROM t."active_year" AND s3."active_month" IS NOT DISTINCT FROM t."active_month"
