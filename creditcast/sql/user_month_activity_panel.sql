WITH {common}
SELECT uid, month, age, sex, "limit", consume_amount, consume_count, loan_amount, loan_count, plannum,
       click_count, month(active_date) AS active_month, year(active_date) - 2015 AS active_year,
       isodow(active_date) - 1 AS active_day_of_week,
       (2016 - year(active_date)) * 12 + month(month) - month(active_date) AS actived_months
FROM panel
