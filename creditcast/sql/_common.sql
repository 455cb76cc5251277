months AS (
  SELECT CAST(m AS DATE) AS month FROM (VALUES ('2016-08-01'), ('2016-09-01'), ('2016-10-01'), ('2016-11-01')) t(m)
),
u AS (
  SELECT uid, age, sex, active_date, pow(5, "limit") - 1 AS "limit" FROM users
),
l_all AS (
  SELECT uid,
         CASE WHEN regexp_full_match(loan_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_cast(loan_time AS TIMESTAMP) END AS ts,
         pow(5, loan_amount) - 1 AS amt, plannum
  FROM loans
),
l AS (
  SELECT uid, ts, CAST(date_trunc('month', ts) AS DATE) AS month, amt, plannum
  FROM l_all WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01'
),
borrowers AS (SELECT DISTINCT uid FROM l_all WHERE ts IS NOT NULL),
rep AS (
  SELECT t.uid, max(pow(5, t.loan_sum) - 1) AS reported
  FROM loan_totals t WHERE t.loan_sum IS NOT NULL AND t.uid IN (SELECT uid FROM borrowers)
  GROUP BY t.uid
),
lsum AS (
  SELECT uid, month, sum(coalesce(amt, 0)) AS loan_amount, count(*) AS loan_count,
         CAST(coalesce(sum(plannum), 0) AS BIGINT) AS plannum
  FROM l GROUP BY uid, month
),
p_all AS (
  SELECT uid, buy_time, cate_id, qty,
         coalesce((pow(5, price) - 1) * qty - (pow(5, discount) - 1), 0) AS net,
         CASE WHEN regexp_full_match(buy_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_cast(buy_time AS TIMESTAMP) END AS ts
  FROM purchases
),
cut AS (SELECT quantile_cont(net, 0.999) AS cut FROM p_all),
p AS (
  SELECT uid, CAST(date_trunc('month', ts) AS DATE) AS month, net
  FROM p_all, cut
  WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01' AND net > 0 AND net < cut.cut
),
psum AS (SELECT uid, month, sum(net) AS consume_amount, count(*) AS consume_count FROM p GROUP BY uid, month),
c AS (
  SELECT uid, CAST(date_trunc('month', ts) AS DATE) AS month, pid, param FROM (
    SELECT uid, pid, param,
           CASE WHEN regexp_full_match(click_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                THEN try_cast(click_time AS TIMESTAMP) END AS ts
    FROM click_log)
  WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01'
),
csum AS (SELECT uid, month, count(*) AS click_count FROM c GROUP BY uid, month),
panel AS (
  SELECT u.uid, m.month, coalesce(u.age, 0) AS age, coalesce(u.sex, 0) AS sex,
         coalesce(u."limit", 0) AS "limit", u.active_date,
         coalesce(ps.consume_amount, 0) AS consume_amount,
         CAST(coalesce(ps.consume_count, 0) AS BIGINT) AS consume_count,
         CASE WHEN m.month = DATE '2016-11-01' AND rep.reported IS NOT NULL THEN rep.reported
              ELSE coalesce(ls.loan_amount, 0) END AS loan_amount,
         CAST(coalesce(ls.loan_count, 0) AS BIGINT) AS loan_count,
         CAST(coalesce(ls.plannum, 0) AS BIGINT) AS plannum,
         CAST(coalesce(cs.click_count, 0) AS BIGINT) AS click_count
  FROM u CROSS JOIN months m
  LEFT JOIN psum ps ON ps.uid = u.uid AND ps.month = m.month
  LEFT JOIN lsum ls ON ls.uid = u.uid AND ls.month = m.month
  LEFT JOIN csum cs ON cs.uid = u.uid AND cs.month = m.month
  LEFT JOIN rep ON rep.uid = u.uid
),
hist AS (
  SELECT *,
    CAST(coalesce(sum(consume_count) OVER w, 0) AS BIGINT) AS consume_count_cum,
    coalesce(sum(consume_amount) OVER w, 0) AS consume_amount_cum,
    coalesce(sum(loan_amount) OVER w, 0) AS loan_amount_cum,
    CAST(coalesce(sum(loan_count) OVER w, 0) AS BIGINT) AS loan_count_cum,
    CAST(coalesce(sum(click_count) OVER w, 0) AS BIGINT) AS click_count_cum,
    CAST(coalesce(sum(plannum) OVER w, 0) AS BIGINT) AS plannum_cum
  FROM panel
  WINDOW w AS (PARTITION BY uid ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
backfilled AS (
  SELECT uid, month, consume_count, consume_amount, loan_amount, loan_count, click_count, plannum,
    CASE WHEN month = DATE '2016-08-01' THEN sum(CASE WHEN month IN (DATE '2016-08-01', DATE '2016-10-01', DATE '2016-11-01') THEN consume_count END) OVER (PARTITION BY uid) / 3.0 ELSE consume_count_cum END AS consume_count_cum,
    CASE WHEN month = DATE '2016-08-01' THEN sum(CASE WHEN month IN (DATE '2016-08-01', DATE '2016-10-01', DATE '2016-11-01') THEN consume_amount END) OVER (PARTITION BY uid) / 3.0 ELSE consume_amount_cum END AS consume_amount_cum,
    CASE WHEN month = DATE '2016-08-01' THEN sum(CASE WHEN month IN (DATE '2016-08-01', DATE '2016-10-01', DATE '2016-11-01') THEN loan_amount END) OVER (PARTITION BY uid) / 3.0 ELSE loan_amount_cum END AS loan_amount_cum,
    CASE WHEN month = DATE '2016-08-01' THEN sum(CASE WHEN month IN (DATE '2016-08-01', DATE '2016-10-01', DATE '2016-11-01') THEN loan_count END) OVER (PARTITION BY uid) / 3.0 ELSE loan_count_cum END AS loan_count_cum,
    CASE WHEN month = DATE '2016-08-01' THEN sum(CASE WHEN month IN (DATE '2016-08-01', DATE '2016-10-01', DATE '2016-11-01') THEN click_count END) OVER (PARTITION BY uid) / 3.0 ELSE click_count_cum END AS click_count_cum,
    CASE WHEN month = DATE '2016-08-01' THEN sum(CASE WHEN month IN (DATE '2016-08-01', DATE '2016-10-01', DATE '2016-11-01') THEN plannum END) OVER (PARTITION BY uid) / 3.0 ELSE plannum_cum END AS plannum_cum
  FROM hist
)
