WITH gaps AS (
    SELECT store_id, max(date) - min(date) + 1 - count(DISTINCT date) AS missing_days
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT count(*) AS n_checked, count(*) FILTER (missing_days > 0) AS n_with_gaps,
    n_with_gaps = 0 AS all_complete
FROM gaps
