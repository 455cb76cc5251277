WITH r AS (
  SELECT u.uid, m.month, row_number() OVER (ORDER BY m.month, u.uid) - 1 AS i, count(*) OVER () AS n
  FROM users u CROSS JOIN (VALUES (DATE '2016-08-01'), (DATE '2016-09-01'), (DATE '2016-10-01')) m(month)
)
SELECT uid, month,
  CAST(CASE WHEN i < (n % 10) * (n // 10 + 1) THEN i // (n // 10 + 1)
       ELSE (n % 10) + (i - (n % 10) * (n // 10 + 1)) // (n // 10) END AS INTEGER) AS fold
FROM r
