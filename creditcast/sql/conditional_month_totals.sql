WITH x AS (
  SELECT uid, loan_amount, CAST(date_trunc('month', CASE WHEN regexp_full_match(loan_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_cast(loan_time AS TIMESTAMP) END) AS DATE) AS mm
  FROM loans
)
SELECT uid,
  coalesce(sum(CASE WHEN mm = DATE '2016-08-01' THEN coalesce(pow(5, loan_amount), 0) END), 0) AS loan_8,
  coalesce(sum(CASE WHEN mm = DATE '2016-09-01' THEN coalesce(pow(5, loan_amount), 0) END), 0) AS loan_9,
  coalesce(sum(CASE WHEN mm = DATE '2016-10-01' THEN coalesce(pow(5, loan_amount), 0) END), 0) AS loan_10,
  coalesce(sum(CASE WHEN mm = DATE '2016-11-01' THEN coalesce(pow(5, loan_amount), 0) END), 0) AS loan_11,
  count(*) FILTER (WHERE mm = DATE '2016-08-01') AS loan_count_8,
  count(*) FILTER (WHERE mm = DATE '2016-09-01') AS loan_count_9,
  count(*) FILTER (WHERE mm = DATE '2016-10-01') AS loan_count_10,
  count(*) FILTER (WHERE mm = DATE '2016-11-01') AS loan_count_11
FROM x GROUP BY uid
