WITH {common}
SELECT uid, month, pid, param, count(*) AS click_count FROM c
WHERE pid IS NOT NULL AND param IS NOT NULL GROUP BY uid, month, pid, param
