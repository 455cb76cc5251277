WITH {common},
rows AS (
  SELECT coalesce(u.age, 0) AS age, CASE WHEN t <= 0 THEN 0 ELSE log(t + 1) / log(5) END AS y FROM (
    SELECT uid, month, lead(loan_amount) OVER (PARTITION BY uid ORDER BY month) AS t FROM panel) p
  JOIN users u USING (uid)
  WHERE month < DATE '2016-11-01'
),
prior AS (SELECT avg(y) AS prior FROM rows),
s AS (SELECT age, count(*) AS n, avg(y) AS m FROM rows GROUP BY age),
ages AS (SELECT DISTINCT coalesce(age, 0) AS age FROM users)
SELECT ages.age, CAST(coalesce(s.n, 0) AS BIGINT) AS n_rows,
       CASE WHEN s.m IS NULL THEN prior.prior
            ELSE prior.prior * (1 - 1 / (1 + exp(-(s.n - 1)))) + s.m * (1 / (1 + exp(-(s.n - 1)))) END AS age_mean
FROM ages LEFT JOIN s ON s.age = ages.age CROSS JOIN prior
