WITH {common}
SELECT uid, month,
  (rank() OVER (PARTITION BY month ORDER BY round(consume_count, 6) DESC) + count(*) OVER (PARTITION BY month, round(consume_count, 6)) * 0.5 - 0.5) AS consume_count_rank,
  (rank() OVER (PARTITION BY month ORDER BY round(consume_count_cum, 6) DESC) + count(*) OVER (PARTITION BY month, round(consume_count_cum, 6)) * 0.5 - 0.5) AS consume_count_cum_rank,
  (rank() OVER (PARTITION BY month ORDER BY round(consume_amount, 6) DESC) + count(*) OVER (PARTITION BY month, round(consume_amount, 6)) * 0.5 - 0.5) AS consume_amount_rank,
  (rank() OVER (PARTITION BY month ORDER BY round(consume_amount_cum, 6) DESC) + count(*) OVER (PARTITION BY month, round(consume_amount_cum, 6)) * 0.5 - 0.5) AS consume_amount_cum_rank,
  (rank() OVER (PARTITION BY month ORDER BY round(loan_count, 6) DESC) + count(*) OVER (PARTITION BY month, round(loan_count, 6)) * 0.5 - 0.5) AS loan_count_rank,
  (rank() OVER (PARTITION BY month ORDER BY round(loan_count_cum, 6) DESC) + count(*) OVER (PARTITION BY month, round(loan_count_cum, 6)) * 0.5 - 0.5) AS loan_count_cum_rank,
  (rank() OVER (PARTITION BY month ORDER BY round(loan_amount, 6) DESC) + count(*) OVER (PARTITION BY month, round(loan_amount, 6)) * 0.5 - 0.5) AS loan_amount_rank,
  (rank() OVER (PARTITION BY month ORDER BY round(loan_amount_cum, 6) DESC) + count(*) OVER (PARTITION BY month, round(loan_amount_cum, 6)) * 0.5 - 0.5) AS loan_amount_cum_rank
FROM backfilled
