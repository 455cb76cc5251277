SELECT source, "check", CAST(row_count AS BIGINT) AS row_count FROM (
SELECT 'users' AS source, 'rows' AS "check", count(*) AS row_count FROM users
UNION ALL SELECT 'users', 'repeated', (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users))
UNION ALL SELECT 'users', 'null_value', count(*) FILTER (WHERE "age" IS NULL OR "sex" IS NULL OR "active_date" IS NULL OR "limit" IS NULL) FROM users
UNION ALL SELECT 'loans' AS source, 'rows' AS "check", count(*) AS row_count FROM loans
UNION ALL SELECT 'loans', 'repeated', (SELECT count(*) FROM loans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loans))
UNION ALL SELECT 'loans', 'null_value', count(*) FILTER (WHERE "loan_amount" IS NULL OR "plannum" IS NULL) FROM loans
UNION ALL SELECT 'loans', 'unknown_uid', count(*) FILTER (WHERE uid NOT IN (SELECT uid FROM users)) FROM loans
UNION ALL SELECT 'loans', 'bad_time', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(loan_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(loan_time AS TIMESTAMP) END) IS NULL) FROM loans
UNION ALL SELECT 'loans', 'out_of_window', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(loan_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(loan_time AS TIMESTAMP) END) IS NOT NULL AND ((CASE WHEN regexp_full_match(loan_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(loan_time AS TIMESTAMP) END) < TIMESTAMP '2016-08-01' OR (CASE WHEN regexp_full_match(loan_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(loan_time AS TIMESTAMP) END) >= TIMESTAMP '2016-12-01')) FROM loans
UNION ALL SELECT 'loan_totals' AS source, 'rows' AS "check", count(*) AS row_count FROM loan_totals
UNION ALL SELECT 'loan_totals', 'repeated', (SELECT count(*) FROM loan_totals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_totals))
UNION ALL SELECT 'loan_totals', 'null_value', count(*) FILTER (WHERE "loan_sum" IS NULL) FROM loan_totals
UNION ALL SELECT 'loan_totals', 'unknown_uid', count(*) FILTER (WHERE uid NOT IN (SELECT uid FROM users)) FROM loan_totals
UNION ALL SELECT 'purchases' AS source, 'rows' AS "check", count(*) AS row_count FROM purchases
UNION ALL SELECT 'purchases', 'repeated', (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
UNION ALL SELECT 'purchases', 'null_value', count(*) FILTER (WHERE "price" IS NULL OR "qty" IS NULL OR "cate_id" IS NULL OR "discount" IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'unknown_uid', count(*) FILTER (WHERE uid NOT IN (SELECT uid FROM users)) FROM purchases
UNION ALL SELECT 'purchases', 'bad_time', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(buy_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(buy_time AS TIMESTAMP) END) IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'out_of_window', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(buy_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(buy_time AS TIMESTAMP) END) IS NOT NULL AND ((CASE WHEN regexp_full_match(buy_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(buy_time AS TIMESTAMP) END) < TIMESTAMP '2016-08-01' OR (CASE WHEN regexp_full_match(buy_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(buy_time AS TIMESTAMP) END) >= TIMESTAMP '2016-12-01')) FROM purchases
UNION ALL SELECT 'click_log' AS source, 'rows' AS "check", count(*) AS row_count FROM click_log
UNION ALL SELECT 'click_log', 'repeated', (SELECT count(*) FROM click_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM click_log))
UNION ALL SELECT 'click_log', 'null_value', count(*) FILTER (WHERE "pid" IS NULL OR "param" IS NULL) FROM click_log
UNION ALL SELECT 'click_log', 'unknown_uid', count(*) FILTER (WHERE uid NOT IN (SELECT uid FROM users)) FROM click_log
UNION ALL SELECT 'click_log', 'bad_time', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(click_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(click_time AS TIMESTAMP) END) IS NULL) FROM click_log
UNION ALL SELECT 'click_log', 'out_of_window', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(click_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(click_time AS TIMESTAMP) END) IS NOT NULL AND ((CASE WHEN regexp_full_match(click_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(click_time AS TIMESTAMP) END) < TIMESTAMP '2016-08-01' OR (CASE WHEN regexp_full_match(click_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(click_time AS TIMESTAMP) END) >= TIMESTAMP '2016-12-01')) FROM click_log
)
