SELECT 'store_days' AS dataset, count(*) - count(DISTINCT (store_id, date)) AS n_duplicates
FROM store_days
UNION ALL SELECT 'future_days', count(*) - count(DISTINCT (store_id, date)) FROM future_days
UNION ALL SELECT 'store_meta', count(*) - count(DISTINCT [store_id]) FROM store_meta
