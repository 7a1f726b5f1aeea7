WITH daily AS (
    SELECT store_id, date, avg(sales) AS sales
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT d.store_id, lag_days, if(e.sales IS NULL, NULL, d.sales) AS x, e.sales AS y
    FROM (SELECT *, unnest([1, 7, 14, 28, 364]) AS lag_days FROM daily) d
    LEFT JOIN daily e ON e.store_id = d.store_id AND e.date = d.date - lag_days
)
SELECT store_id, lag_days, count(y) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY store_id, lag_days
