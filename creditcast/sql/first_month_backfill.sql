WITH {common}
SELECT uid, month, CAST(consume_count_cum AS DOUBLE) AS consume_count_cum, consume_amount_cum,
       loan_amount_cum, CAST(loan_count_cum AS DOUBLE) AS loan_count_cum,
       CAST(click_count_cum AS DOUBLE) AS click_count_cum, CAST(plannum_cum AS DOUBLE) AS plannum_cum
FROM backfilled
