WITH s AS (
  SELECT uid, price, qty, cate_id, discount,
         CASE WHEN regexp_full_match(buy_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_cast(buy_time AS TIMESTAMP) END AS ts
  FROM purchases
)
SELECT uid, ts AS buy_time, CAST(date_trunc('month', ts) AS DATE) AS month,
       pow(5, price) - 1 AS price, qty, cate_id, coalesce(pow(5, discount) - 1, 0) AS discount,
       (pow(5, price) - 1) * qty - coalesce(pow(5, discount) - 1, 0) AS net
FROM s
WHERE ts IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND uid IN (SELECT uid FROM users)
