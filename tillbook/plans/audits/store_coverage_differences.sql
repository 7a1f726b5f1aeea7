SELECT 'store_days' AS present_in, 'store_meta' AS absent_from, store_id
FROM (SELECT store_id FROM store_days EXCEPT SELECT store_id FROM store_meta)
UNION ALL
SELECT 'future_days' AS present_in, 'store_meta' AS absent_from, store_id
FROM (SELECT store_id FROM future_days EXCEPT SELECT store_id FROM store_meta)
UNION ALL
SELECT 'store_meta' AS present_in, 'store_days' AS absent_from, store_id
FROM (SELECT store_id FROM store_meta EXCEPT SELECT store_id FROM store_days)
