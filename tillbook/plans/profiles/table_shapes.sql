SELECT 'store_days' AS dataset, count(*) AS n_rows, 8 AS n_columns FROM store_days
UNION ALL SELECT 'future_days', count(*), 7 FROM future_days
UNION ALL SELECT 'store_meta', count(*), 4 FROM store_meta
