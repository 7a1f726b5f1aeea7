SELECT 'store_days' AS dataset, count(DISTINCT [store_id]) AS n_keys FROM store_days
UNION ALL SELECT 'future_days', count(DISTINCT [store_id]) FROM future_days
UNION ALL SELECT 'store_meta', count(DISTINCT [store_id]) FROM store_meta
