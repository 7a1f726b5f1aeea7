WITH daily AS (
    SELECT store_id, date, avg(sales) AS sales
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL AND open = 1
    GROUP BY ALL
),
folds AS (
    SELECT fold, last_date - 42 * fold AS cutoff
    FROM (SELECT max(date) AS last_date, unnest([1, 2, 3]) AS fold FROM daily)
),
scored AS (
    SELECT fold, cutoff, t.sales AS actual,
        avg(p.sales) AS mean,
        avg(p.sales) FILTER (isodow(p.date) = isodow(t.date)) AS weekday_mean,
        arg_max(p.sales, p.date) FILTER (isodow(p.date) = isodow(t.date)) AS seasonal_naive
    FROM folds
    JOIN daily t ON t.date > cutoff AND t.date <= cutoff + 42
    JOIN daily p ON p.store_id = t.store_id AND p.date <= cutoff
    GROUP BY fold, cutoff, t.store_id, t.date, t.sales
    HAVING weekday_mean IS NOT NULL
)
SELECT fold, method, cutoff, count(*) AS n_days, avg(abs(actual - prediction)) AS mae,
    sqrt(avg((actual - prediction) ** 2)) AS rmse,
    sum(abs(actual - prediction)) / nullif(sum(abs(actual)), 0) AS wape
FROM scored UNPIVOT (prediction FOR method IN (mean, weekday_mean, seasonal_naive))
GROUP BY ALL
