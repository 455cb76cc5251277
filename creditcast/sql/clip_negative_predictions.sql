SELECT model, uid, CASE WHEN target < 0 THEN 0 ELSE target END AS target
FROM model_scores WHERE month = DATE '2016-11-01'
