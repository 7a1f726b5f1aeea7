SELECT 'sales' AS column_name, count(*) AS n_violations
FROM store_days WHERE open = 0 AND sales IS DISTINCT FROM 0
UNION ALL
SELECT 'customers', count(*) FROM store_days WHERE open = 0 AND customers IS DISTINCT FROM 0
