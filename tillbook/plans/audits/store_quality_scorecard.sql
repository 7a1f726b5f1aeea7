WITH ids AS (
    SELECT 'store_days' AS dataset, store_id FROM store_days
    UNION SELECT 'future_days', store_id FROM future_days
    UNION SELECT 'store_meta', store_id FROM store_meta
),
past AS (
    SELECT store_id, count(*) AS n, count(*) - count(DISTINCT [date]) AS surplus,
        max(date) - min(date) + 1 - count(DISTINCT date) AS absent,
        count(*) - count(sales) AS unknown_sales,
        count(*) FILTER (open = 0 AND (sales IS DISTINCT FROM 0 OR customers IS DISTINCT FROM 0))
            AS violations
    FROM store_days
    GROUP BY ALL
),
planned AS (
    SELECT store_id, count(*) AS n, count(*) - count(open) AS unknown_open
    FROM future_days
    GROUP BY ALL
),
listed AS (SELECT store_id, count(*) AS n FROM store_meta GROUP BY ALL)
SELECT store_id,
    coalesce(past.n, 0) AS history_rows,
    coalesce(planned.n, 0) AS future_rows,
    coalesce(listed.n, 0) AS meta_rows,
    coalesce(surplus, 0) AS duplicate_keys,
    coalesce(absent, 0) AS missing_days,
    coalesce(unknown_sales, 0) AS null_sales,
    coalesce(violations, 0) AS closed_violations,
    coalesce(unknown_open, 0) AS open_missing,
    history_rows > 0 AND future_rows > 0 AND meta_rows = 1
        AND duplicate_keys = 0 AND missing_days = 0 AND open_missing = 0 AS ready
FROM (SELECT DISTINCT store_id FROM ids WHERE store_id IS NOT NULL)
LEFT JOIN past USING (store_id)
LEFT JOIN planned USING (store_id)
LEFT JOIN listed USING (store_id)
