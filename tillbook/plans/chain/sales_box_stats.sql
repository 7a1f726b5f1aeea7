WITH boxed AS (
    SELECT *, quantile_cont(sales, 0.25) OVER () AS q1, quantile_cont(sales, 0.75) OVER () AS q3,
        CASE WHEN sales < q1 - 1.5 * (q3 - q1) THEN 'low'
            WHEN sales > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM store_days
)
SELECT min(q1) AS q1, median(sales) AS median, min(q3) AS q3,
    least(min(sales) FILTER (side IS DISTINCT FROM 'low'), min(q1)) AS whisker_low,
    greatest(max(sales) FILTER (side IS DISTINCT FROM 'high'), min(q3)) AS whisker_high,
    count(side) AS n_outliers
FROM boxed
