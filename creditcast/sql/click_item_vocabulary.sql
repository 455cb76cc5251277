WITH pids AS (SELECT DISTINCT pid FROM click_log WHERE pid IS NOT NULL),
params AS (SELECT DISTINCT param FROM click_log WHERE param IS NOT NULL),
seen AS (SELECT DISTINCT pid, param FROM click_log WHERE pid IS NOT NULL AND param IS NOT NULL)
SELECT a.pid, b.param, CAST(a.pid AS VARCHAR) || '_' || CAST(b.param AS VARCHAR) AS item,
       CAST(row_number() OVER (ORDER BY a.pid, b.param) - 1 AS INTEGER) AS item_index,
       s.pid IS NOT NULL AS seen
FROM pids a CROSS JOIN params b LEFT JOIN seen s ON s.pid = a.pid AND s.param = b.param
