WITH daily AS (
    SELECT store_id, date, avg(sales) AS sales
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL AND open = 1
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY date)
        - row_number() OVER (PARTITION BY store_id, sales ORDER BY date) AS run
    FROM daily
)
SELECT store_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, sales
FROM runs
GROUP BY store_id, sales, run
HAVING n_days >= 7
