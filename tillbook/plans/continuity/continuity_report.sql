SELECT store_id, min(date) AS start_date, max(date) AS end_date,
    count(DISTINCT date) AS actual_days, end_date - start_date + 1 AS expected_days,
    expected_days - actual_days AS missing_days
FROM store_days
WHERE store_id IS NOT NULL AND date IS NOT NULL
GROUP BY store_id
