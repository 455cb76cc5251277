SELECT plannum, count(*) AS loan_count FROM loans GROUP BY plannum
