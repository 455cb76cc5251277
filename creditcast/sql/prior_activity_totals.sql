WITH {common}
SELECT uid, month, consume_count_cum, consume_amount_cum, loan_amount_cum, loan_count_cum, click_count_cum, plannum_cum
FROM hist
