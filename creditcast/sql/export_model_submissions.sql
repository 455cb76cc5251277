SELECT model, uid, target FROM model_scores WHERE month = DATE '2016-11-01'
