WITH totals AS (
    SELECT date, coalesce(sum(sales), 0)::BIGINT AS sales
    FROM store_days
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER last_seven = 7 THEN avg(sales) OVER last_seven END AS rolling_7
FROM totals
WINDOW last_seven AS (ORDER BY date ROWS 6 PRECEDING)
