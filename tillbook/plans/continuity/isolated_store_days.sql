SELECT store_id, date,
    least(date - lag(date) OVER store, lead(date) OVER store - date)::INTEGER AS days_to_nearest
FROM (SELECT DISTINCT store_id, date FROM store_days)
WHERE store_id IS NOT NULL AND date IS NOT NULL
WINDOW store AS (PARTITION BY store_id ORDER BY date)
QUALIFY days_to_nearest >= 28
