SELECT CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (SELECT customers AS x, sales AS y FROM store_days)
WHERE x IS NOT NULL AND y IS NOT NULL
