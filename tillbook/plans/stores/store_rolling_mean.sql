WITH totals AS (
    SELECT store_id, date, coalesce(sum(sales), 0)::BIGINT AS sales
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER last_seven = 7 THEN avg(sales) OVER last_seven END AS rolling_7
FROM totals
WINDOW last_seven AS (PARTITION BY store_id ORDER BY date ROWS 6 PRECEDING)
