WITH {common},
s AS (SELECT month, age, sex, avg(loan_amount) AS a, median(loan_amount) AS md FROM panel GROUP BY month, age, sex)
SELECT p.uid, p.month, p.loan_amount, s.a AS avg_loan_amount, s.md AS median_loan_amount,
       CASE WHEN s.a <> 0 THEN (p.loan_amount - s.a) / s.a END AS dev_loan_amount,
       CASE WHEN s.md = 0 THEN 0 ELSE (p.loan_amount - s.md) / s.md END AS dev_median_loan_amount
FROM panel p JOIN s ON s.month = p.month AND s.age = p.age AND s.sex = p.sex
