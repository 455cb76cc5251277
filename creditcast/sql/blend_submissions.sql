WITH a AS (SELECT uid, target FROM model_scores WHERE month = DATE '2016-11-01' AND model = 'm_leafwise' AND target IS NOT NULL),
b AS (SELECT uid, target FROM model_scores WHERE month = DATE '2016-11-01' AND model = 'm_boost_a' AND target IS NOT NULL)
SELECT a.uid, greatest(0.2 * a.target + 0.8 * b.target, 0) AS target FROM a JOIN b ON a.uid = b.uid
