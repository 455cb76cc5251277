WITH {common},
nov AS (SELECT uid, sum(coalesce(amt, 0)) AS summed FROM l WHERE month = DATE '2016-11-01' GROUP BY uid)
SELECT u.uid, coalesce(nov.summed, 0) AS summed, coalesce(rep.reported, nov.summed, 0) AS loan_amount,
       rep.reported IS NOT NULL AS overridden
FROM users u LEFT JOIN nov ON nov.uid = u.uid LEFT JOIN rep ON rep.uid = u.uid
