WITH {common},
pq AS (
  SELECT uid, CAST(date_trunc('month', ts) AS DATE) AS month, cate_id, coalesce(sum(qty), 0) AS qty FROM p_all
  WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01' AND cate_id IS NOT NULL
  GROUP BY 1, 2, 3
),
b AS (SELECT uid, month, count(*) FILTER (WHERE qty > 0) AS n FROM pq GROUP BY uid, month)
SELECT u.uid, m.month, CAST(coalesce(b.n, 0) AS INTEGER) AS cat_counts
FROM users u CROSS JOIN months m LEFT JOIN b ON b.uid = u.uid AND b.month = m.month
