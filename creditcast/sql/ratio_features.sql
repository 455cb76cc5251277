WITH {common}
SELECT uid, month,
  coalesce(loan_count / nullif(plannum, 0), 0) AS lc_per_plannum,
  coalesce(loan_amount / nullif(loan_count, 0), 0) AS lm_per_loan,
  coalesce(loan_amount / nullif(plannum, 0), 0) AS lm_per_plan,
  coalesce(consume_amount / nullif(consume_count, 0), 0) AS cm_per_cc,
  coalesce(loan_count_cum / nullif(plannum_cum, 0), 0) AS lc_cum_per_plannum_cum,
  coalesce(loan_amount_cum / nullif(loan_count_cum, 0), 0) AS lm_cum_per_loan_cum,
  coalesce(loan_amount_cum / nullif(plannum_cum, 0), 0) AS lm_cum_per_plan_cum,
  coalesce(consume_amount_cum / nullif(consume_count_cum, 0), 0) AS cm_cum_per_cc_cum
FROM backfilled
