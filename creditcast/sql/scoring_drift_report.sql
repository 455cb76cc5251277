WITH {common},
long AS (
  SELECT month = DATE '2016-11-01' AS scored, measure, value FROM (
    SELECT month, round(consume_amount, 2) AS consume_amount, CAST(consume_count AS DOUBLE) AS consume_count,
           round(loan_amount, 2) AS loan_amount, CAST(loan_count AS DOUBLE) AS loan_count,
           CAST(plannum AS DOUBLE) AS plannum, CAST(click_count AS DOUBLE) AS click_count
    FROM panel)
  UNPIVOT (value FOR measure IN (consume_amount, consume_count, loan_amount, loan_count, plannum, click_count))
),
sizes AS (
  SELECT measure, count(*) FILTER (scored) AS n_score, count(*) FILTER (NOT scored) AS n_train,
         avg(value) FILTER (NOT scored) AS train_mean, avg(value) FILTER (scored) AS score_mean
  FROM long GROUP BY measure
),
upto AS (
  SELECT measure, value, sum(s) OVER w AS s, sum(t) OVER w AS t FROM (
    SELECT measure, value, count(*) FILTER (scored) AS s, count(*) FILTER (NOT scored) AS t FROM long GROUP BY measure, value)
  WINDOW w AS (PARTITION BY measure ORDER BY value)
)
SELECT measure, any_value(train_mean) AS train_mean, any_value(score_mean) AS score_mean,
       max(abs(s / n_score - t / n_train)) AS drift
FROM upto JOIN sizes USING (measure) GROUP BY measure
