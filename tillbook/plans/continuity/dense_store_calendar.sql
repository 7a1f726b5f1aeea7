WITH dated AS (SELECT * FROM store_days WHERE store_id IS NOT NULL AND date IS NOT NULL),
calendar AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM dated
    GROUP BY store_id
),
days AS (
    SELECT c.store_id, c.date, isodow(c.date) AS weekday, count(d.date) AS n_rows,
        avg(d.sales) AS sales
    FROM calendar c LEFT JOIN dated d ON d.store_id = c.store_id AND d.date = c.date
    GROUP BY ALL
)
SELECT d.store_id, d.date, d.n_rows, seen.sales,
    CASE WHEN seen.date = d.date THEN 'observed' WHEN seen.date < d.date THEN 'filled'
        ELSE 'unknown' END AS status
FROM days d
ASOF LEFT JOIN (FROM days WHERE sales IS NOT NULL) seen
    ON seen.store_id = d.store_id AND seen.weekday = d.weekday AND seen.date <= d.date
