WITH {common}
SELECT uid, month, pid, count(*) AS click_count FROM c GROUP BY uid, month, pid
