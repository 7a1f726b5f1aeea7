WITH daily AS (
    SELECT store_id, date, avg(sales) AS sales
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL AND open = 1
    GROUP BY ALL
),
planned AS (
    SELECT store_id, date, bool_and(open IS NOT DISTINCT FROM 0) AS closed
    FROM future_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT p.store_id, p.date, if(closed, 0, arg_max(d.sales, d.date)) AS forecast,
    if(closed, NULL, max(d.date)) AS source_date
FROM planned p
LEFT JOIN daily d ON d.store_id = p.store_id AND isodow(d.date) = isodow(p.date) AND d.date < p.date
GROUP BY p.store_id, p.date, closed
