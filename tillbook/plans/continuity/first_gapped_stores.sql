WITH gaps AS (
    SELECT store_id, max(date) - min(date) + 1 - count(DISTINCT date) AS missing_days
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY store_id)::INTEGER AS ordinal, *
FROM gaps
WHERE missing_days > 0
QUALIFY ordinal <= 10
