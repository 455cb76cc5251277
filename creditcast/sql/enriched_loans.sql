WITH {common}
SELECT l_all.uid, l_all.ts AS loan_time, CAST(date_trunc('month', l_all.ts) AS DATE) AS month,
       l_all.amt AS loan_amount, l_all.plannum, u.age, u.sex, u.active_date, u."limit",
       CAST(CAST(l_all.ts AS DATE) - u.active_date AS INTEGER) AS loan_day_active
FROM l_all LEFT JOIN u ON u.uid = l_all.uid
