WITH {common},
lstat AS (
  SELECT uid, month, sum(coalesce(amt, 0)) AS loan_amount, count(*) AS loan_count,
         coalesce(sum(plannum), 0) AS plannum, median(coalesce(amt, 0)) AS loan_amount_median,
         CAST(median(plannum) AS DOUBLE) AS plannum_median
  FROM l GROUP BY uid, month
),
modes AS (
  SELECT uid, month, plannum AS pln,
         row_number() OVER (PARTITION BY uid, month ORDER BY count(*) DESC, plannum) AS rn
  FROM l WHERE plannum IS NOT NULL GROUP BY uid, month, plannum
),
lfull AS (
  SELECT s.*, m.pln FROM lstat s LEFT JOIN modes m ON m.uid = s.uid AND m.month = s.month AND m.rn = 1
),
wb AS (SELECT uid, coalesce(max(consume_amount) FILTER (WHERE month = DATE '2016-08-01'), 0) AS "8_consume_amount", CAST(coalesce(max(consume_count) FILTER (WHERE month = DATE '2016-08-01'), 0) AS BIGINT) AS "8_consume_count", coalesce(max(consume_amount) FILTER (WHERE month = DATE '2016-09-01'), 0) AS "9_consume_amount", CAST(coalesce(max(consume_count) FILTER (WHERE month = DATE '2016-09-01'), 0) AS BIGINT) AS "9_consume_count", coalesce(max(consume_amount) FILTER (WHERE month = DATE '2016-10-01'), 0) AS "10_consume_amount", CAST(coalesce(max(consume_count) FILTER (WHERE month = DATE '2016-10-01'), 0) AS BIGINT) AS "10_consume_count", coalesce(max(consume_amount) FILTER (WHERE month = DATE '2016-11-01'), 0) AS "11_consume_amount", CAST(coalesce(max(consume_count) FILTER (WHERE month = DATE '2016-11-01'), 0) AS BIGINT) AS "11_consume_count" FROM psum GROUP BY uid),
wl AS (SELECT uid, coalesce(max(loan_amount) FILTER (WHERE month = DATE '2016-08-01'), 0) AS "8_loan_amount", CAST(coalesce(max(loan_count) FILTER (WHERE month = DATE '2016-08-01'), 0) AS BIGINT) AS "8_loan_count", CAST(coalesce(max(plannum) FILTER (WHERE month = DATE '2016-08-01'), 0) AS BIGINT) AS "8_plannum", CAST(coalesce(max(pln) FILTER (WHERE month = DATE '2016-08-01'), 0) AS INTEGER) AS "8_pln", coalesce(max(loan_amount_median) FILTER (WHERE month = DATE '2016-08-01'), 0) AS "8_loan_amount_median", coalesce(max(plannum_median) FILTER (WHERE month = DATE '2016-08-01'), 0) AS "8_plannum_median", coalesce(max(loan_amount) FILTER (WHERE month = DATE '2016-09-01'), 0) AS "9_loan_amount", CAST(coalesce(max(loan_count) FILTER (WHERE month = DATE '2016-09-01'), 0) AS BIGINT) AS "9_loan_count", CAST(coalesce(max(plannum) FILTER (WHERE month = DATE '2016-09-01'), 0) AS BIGINT) AS "9_plannum", CAST(coalesce(max(pln) FILTER (WHERE month = DATE '2016-09-01'), 0) AS INTEGER) AS "9_pln", coalesce(max(loan_amount_median) FILTER (WHERE month = DATE '2016-09-01'), 0) AS "9_loan_amount_median", coalesce(max(plannum_median) FILTER (WHERE month = DATE '2016-09-01'), 0) AS "9_plannum_median", coalesce(max(loan_amount) FILTER (WHERE month = DATE '2016-10-01'), 0) AS "10_loan_amount", CAST(coalesce(max(loan_count) FILTER (WHERE month = DATE '2016-10-01'), 0) AS BIGINT) AS "10_loan_count", CAST(coalesce(max(plannum) FILTER (WHERE month = DATE '2016-10-01'), 0) AS BIGINT) AS "10_plannum", CAST(coalesce(max(pln) FILTER (WHERE month = DATE '2016-10-01'), 0) AS INTEGER) AS "10_pln", coalesce(max(loan_amount_median) FILTER (WHERE month = DATE '2016-10-01'), 0) AS "10_loan_amount_median", coalesce(max(plannum_median) FILTER (WHERE month = DATE '2016-10-01'), 0) AS "10_plannum_median", coalesce(max(loan_amount) FILTER (WHERE month = DATE '2016-11-01'), 0) AS "11_loan_amount", CAST(coalesce(max(loan_count) FILTER (WHERE month = DATE '2016-11-01'), 0) AS BIGINT) AS "11_loan_count", CAST(coalesce(max(plannum) FILTER (WHERE month = DATE '2016-11-01'), 0) AS BIGINT) AS "11_plannum", CAST(coalesce(max(pln) FILTER (WHERE month = DATE '2016-11-01'), 0) AS INTEGER) AS "11_pln", coalesce(max(loan_amount_median) FILTER (WHERE month = DATE '2016-11-01'), 0) AS "11_loan_amount_median", coalesce(max(plannum_median) FILTER (WHERE month = DATE '2016-11-01'), 0) AS "11_plannum_median" FROM lfull GROUP BY uid),
wc AS (SELECT uid, CAST(coalesce(max(click_count) FILTER (WHERE month = DATE '2016-08-01'), 0) AS BIGINT) AS "8_click_count", CAST(coalesce(max(click_count) FILTER (WHERE month = DATE '2016-09-01'), 0) AS BIGINT) AS "9_click_count", CAST(coalesce(max(click_count) FILTER (WHERE month = DATE '2016-10-01'), 0) AS BIGINT) AS "10_click_count", CAST(coalesce(max(click_count) FILTER (WHERE month = DATE '2016-11-01'), 0) AS BIGINT) AS "11_click_count" FROM csum GROUP BY uid)
SELECT u.uid, u.age, u.sex, u.active_date, u."limit", wb."8_consume_amount", wb."8_consume_count", wl."8_loan_amount", wl."8_loan_count", wl."8_plannum", wl."8_pln", wl."8_loan_amount_median", wl."8_plannum_median", wc."8_click_count", wb."9_consume_amount", wb."9_consume_count", wl."9_loan_amount", wl."9_loan_count", wl."9_plannum", wl."9_pln", wl."9_loan_amount_median", wl."9_plannum_median", wc."9_click_count", wb."10_consume_amount", wb."10_consume_count", wl."10_loan_amount", wl."10_loan_count", wl."10_plannum", wl."10_pln", wl."10_loan_amount_median", wl."10_plannum_median", wc."10_click_count", wb."11_consume_amount", wb."11_consume_count", coalesce(rep.reported, wl."11_loan_amount") AS "11_loan_amount", wl."11_loan_count", wl."11_plannum", wl."11_pln", wl."11_loan_amount_median", wl."11_plannum_median", wc."11_click_count"
FROM u LEFT JOIN wb ON wb.uid = u.uid LEFT JOIN wl ON wl.uid = u.uid LEFT JOIN wc ON wc.uid = u.uid
LEFT JOIN rep ON rep.uid = u.uid
