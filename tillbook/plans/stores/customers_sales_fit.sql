WITH trading AS (
    SELECT * FROM store_days WHERE open = 1 AND store_id IS NOT NULL AND sales IS NOT NULL
)
SELECT store_id, count(*) AS n_rows,
    CASE WHEN min(customers) < max(customers) THEN regr_slope(sales, customers) END AS slope,
    CASE WHEN min(customers) < max(customers) THEN regr_intercept(sales, customers) END
        AS intercept,
    CASE WHEN min(customers) < max(customers) AND min(sales) < max(sales)
        THEN corr(sales, customers) END AS r
FROM trading
WHERE customers IS NOT NULL
GROUP BY store_id
