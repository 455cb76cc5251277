WITH {common},
truth AS (
  SELECT uid, month, CASE WHEN t <= 0 THEN 0 ELSE log(t + 1) / log(5) END AS real FROM (
    SELECT uid, month, lead(loan_amount) OVER (PARTITION BY uid ORDER BY month) AS t FROM panel)
  WHERE month < DATE '2016-11-01'
),
oof AS (
  SELECT s.model, s.target, t.real FROM model_scores s JOIN truth t ON t.uid = s.uid AND t.month = s.month
  WHERE s.month BETWEEN DATE '2016-08-01' AND DATE '2016-10-01' AND s.fold IS NOT NULL AND s.target IS NOT NULL
),
v AS (
  SELECT model, 'predict' AS quantity, target AS value FROM oof
  UNION ALL SELECT model, 'real', real FROM oof
  UNION ALL SELECT model, 'error', abs(target - real) FROM oof
),
b AS (SELECT model, quantity, min(value) AS lo, max(value) AS hi FROM v GROUP BY model, quantity),
binned AS (
  SELECT v.model, v.quantity,
         CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((v.value - b.lo) / ((b.hi - b.lo) / 10)) AS INTEGER) + 1, 10) END AS bin
  FROM v JOIN b USING (model, quantity)
),
cnt AS (SELECT model, quantity, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (
  SELECT b.model, b.quantity, g.bin, b.lo, b.hi FROM b,
  LATERAL (SELECT unnest(range(1, CASE WHEN b.hi = b.lo THEN 2 ELSE 11 END)) AS bin) g
)
SELECT g.model, g.quantity, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10) END AS bin_low,
       CASE WHEN g.hi = g.lo THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 10) END AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM grid g LEFT JOIN cnt c ON c.model = g.model AND c.quantity = g.quantity AND c.bin = g.bin
