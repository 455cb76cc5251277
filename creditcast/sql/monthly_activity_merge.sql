WITH {common},
pp AS (SELECT uid, CAST(date_trunc('month', ts) AS DATE) AS month FROM p_all WHERE ts >= TIMESTAMP '2016-08-01' AND ts < TIMESTAMP '2016-12-01'),
x AS (
  SELECT uid, month, 1 AS lc, 0 AS pc, 0 AS cc FROM l
  UNION ALL SELECT uid, month, 0, 1, 0 FROM pp
  UNION ALL SELECT uid, month, 0, 0, 1 FROM c
)
SELECT uid, month, CAST(sum(lc) AS BIGINT) AS loan_count, CAST(sum(pc) AS BIGINT) AS purchase_count,
       CAST(sum(cc) AS BIGINT) AS click_count
FROM x GROUP BY uid, month
