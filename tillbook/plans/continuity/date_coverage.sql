SELECT 'store_days' AS dataset, min(date) AS start_date, max(date) AS end_date,
    count(DISTINCT date) AS n_dates
FROM store_days
UNION ALL SELECT 'future_days', min(date), max(date), count(DISTINCT date) FROM future_days
