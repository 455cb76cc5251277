WITH {common}
SELECT uid, month, count(*) AS click_count FROM c GROUP BY uid, month
