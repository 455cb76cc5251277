WITH ms AS (SELECT DISTINCT model FROM model_scores),
nov AS (SELECT model, uid, target FROM model_scores WHERE month = DATE '2016-11-01')
SELECT ms.model, u.uid, CASE WHEN n.uid IS NULL THEN 'absent' ELSE 'null' END AS reason
FROM ms CROSS JOIN users u LEFT JOIN nov n ON n.model = ms.model AND n.uid = u.uid
WHERE n.uid IS NULL OR n.target IS NULL
