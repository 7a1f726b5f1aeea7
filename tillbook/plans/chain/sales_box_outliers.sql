WITH boxed AS (
    SELECT *, quantile_cont(sales, 0.25) OVER () AS q1, quantile_cont(sales, 0.75) OVER () AS q3,
        CASE WHEN sales < q1 - 1.5 * (q3 - q1) THEN 'low'
            WHEN sales > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM store_days
)
SELECT * EXCLUDE (q1, q3) FROM boxed WHERE side IS NOT NULL
