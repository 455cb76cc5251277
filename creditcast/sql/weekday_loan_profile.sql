WITH {common},
w AS (
  SELECT uid, month,
  coalesce(sum(CASE WHEN d = 0 THEN coalesce(amt, 0) END), 0) AS dow_0_loan_amount,
  coalesce(sum(CASE WHEN d = 1 THEN coalesce(amt, 0) END), 0) AS dow_1_loan_amount,
  coalesce(sum(CASE WHEN d = 2 THEN coalesce(amt, 0) END), 0) AS dow_2_loan_amount,
  coalesce(sum(CASE WHEN d = 3 THEN coalesce(amt, 0) END), 0) AS dow_3_loan_amount,
  coalesce(sum(CASE WHEN d = 4 THEN coalesce(amt, 0) END), 0) AS dow_4_loan_amount,
  coalesce(sum(CASE WHEN d = 5 THEN coalesce(amt, 0) END), 0) AS dow_5_loan_amount,
  coalesce(sum(CASE WHEN d = 6 THEN coalesce(amt, 0) END), 0) AS dow_6_loan_amount,
  count(*) FILTER (WHERE d = 0) AS dow_0_loan_count,
  count(*) FILTER (WHERE d = 1) AS dow_1_loan_count,
  count(*) FILTER (WHERE d = 2) AS dow_2_loan_count,
  count(*) FILTER (WHERE d = 3) AS dow_3_loan_count,
  count(*) FILTER (WHERE d = 4) AS dow_4_loan_count,
  count(*) FILTER (WHERE d = 5) AS dow_5_loan_count,
  count(*) FILTER (WHERE d = 6) AS dow_6_loan_count
  FROM (SELECT *, isodow(ts) - 1 AS d FROM l) GROUP BY uid, month
)
SELECT u.uid, m.month, coalesce(w.dow_0_loan_amount, 0) AS dow_0_loan_amount, coalesce(w.dow_1_loan_amount, 0) AS dow_1_loan_amount, coalesce(w.dow_2_loan_amount, 0) AS dow_2_loan_amount, coalesce(w.dow_3_loan_amount, 0) AS dow_3_loan_amount, coalesce(w.dow_4_loan_amount, 0) AS dow_4_loan_amount, coalesce(w.dow_5_loan_amount, 0) AS dow_5_loan_amount, coalesce(w.dow_6_loan_amount, 0) AS dow_6_loan_amount, CAST(coalesce(w.dow_0_loan_count, 0) AS BIGINT) AS dow_0_loan_count, CAST(coalesce(w.dow_1_loan_count, 0) AS BIGINT) AS dow_1_loan_count, CAST(coalesce(w.dow_2_loan_count, 0) AS BIGINT) AS dow_2_loan_count, CAST(coalesce(w.dow_3_loan_count, 0) AS BIGINT) AS dow_3_loan_count, CAST(coalesce(w.dow_4_loan_count, 0) AS BIGINT) AS dow_4_loan_count, CAST(coalesce(w.dow_5_loan_count, 0) AS BIGINT) AS dow_5_loan_count, CAST(coalesce(w.dow_6_loan_count, 0) AS BIGINT) AS dow_6_loan_count
FROM users u CROSS JOIN months m LEFT JOIN w ON w.uid = u.uid AND w.month = m.month
