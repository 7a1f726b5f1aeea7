WITH daily AS (
    SELECT store_id, date, avg(sales) AS sales
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL
),
trends AS (
    SELECT d.store_id, d.date, d.sales, CASE WHEN count(*) = 7 THEN avg(near.sales) END AS trend
    FROM (SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS step FROM daily) d
    JOIN daily near ON near.store_id = d.store_id AND near.date = d.date + step
    GROUP BY d.store_id, d.date, d.sales
)
SELECT *,
    avg(sales / trend) FILTER (trend > 0) OVER (PARTITION BY store_id, isodow(date)) AS seasonal,
    CASE WHEN seasonal > 0 THEN sales / seasonal END AS adjusted
FROM trends
