WITH {common},
pq AS (
  SELECT uid, CAST(date_trunc('month', ts) AS DATE) AS month, cate_id, qty FROM p_all
  WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01' AND cate_id IS NOT NULL
)
SELECT uid, month, cate_id, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty FROM pq GROUP BY uid, month, cate_id
