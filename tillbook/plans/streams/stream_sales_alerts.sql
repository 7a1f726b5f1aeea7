WITH trading AS (
    SELECT * FROM store_days WHERE open = 1 AND store_id IS NOT NULL AND sales IS NOT NULL
),
boxes AS (
    SELECT store_id, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3
    FROM trading
    GROUP BY ALL
),
fences AS (
    SELECT store_id, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
    FROM boxes
)
SELECT DISTINCT report_id, store_id, date, sales,
    CASE
        WHEN open = 0 AND sales IS DISTINCT FROM 0 THEN 'closed_with_sales'
        WHEN open = 1 AND sales < fence_low THEN 'low'
        WHEN open = 1 AND sales > fence_high THEN 'high'
    END AS alert
FROM day_reports LEFT JOIN fences USING (store_id)
WHERE alert IS NOT NULL
