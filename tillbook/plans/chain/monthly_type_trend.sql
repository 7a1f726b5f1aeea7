WITH months AS (
    SELECT store_type, store_id, date_trunc('month', date)::DATE AS month_start, sum(sales) AS sales
    FROM store_days JOIN store_meta USING (store_id)
    WHERE date IS NOT NULL AND sales IS NOT NULL AND store_type IS NOT NULL
    GROUP BY ALL
)
SELECT m.store_type, m.month_start, sum(m.sales)::BIGINT AS total_sales, count(*) AS n_stores,
    count(e.sales) AS n_comparable,
    CASE WHEN sum(e.sales) > 0 THEN sum(m.sales) FILTER (e.sales IS NOT NULL) / sum(e.sales) END
        AS comparable_ratio
FROM months m
LEFT JOIN months e ON e.store_type = m.store_type AND e.store_id = m.store_id
    AND e.month_start + INTERVAL 1 YEAR = m.month_start
GROUP BY m.store_type, m.month_start
