SELECT model, uid, target,
       row_number() OVER (PARTITION BY model ORDER BY target ASC NULLS LAST, uid) AS position
FROM model_scores WHERE month = DATE '2016-11-01'
