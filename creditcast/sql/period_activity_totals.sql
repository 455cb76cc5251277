WITH {common}
SELECT uid, month, CAST(sum(consume_count) OVER (PARTITION BY uid) AS BIGINT) AS consume_counts_sum,
       sum(consume_amount) OVER (PARTITION BY uid) AS consume_amounts_sum,
       CAST(sum(click_count) OVER (PARTITION BY uid) AS BIGINT) AS click_counts_sum
FROM panel
