WITH gaps AS (
    SELECT store_id, max(date) - min(date) + 1 - count(DISTINCT date) AS missing_days
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT count(*) AS n_rows, 8 AS n_columns,
    min(date) AS start_date, max(date) AS end_date, count(DISTINCT date) AS n_dates,
    count(DISTINCT store_id) AS n_stores,
    (SELECT count(*) FROM gaps WHERE missing_days > 0) AS stores_with_gaps,
    NOT EXISTS (FROM gaps WHERE missing_days > 0) AS all_complete,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_days)) AS duplicate_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id, date FROM store_days))
        AS duplicate_keys,
    count(*) FILTER (open = 0 AND sales IS DISTINCT FROM 0) AS closed_with_sales,
    count(*) FILTER (open = 0 AND customers IS DISTINCT FROM 0) AS closed_with_customers
FROM store_days
