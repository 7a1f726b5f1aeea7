WITH dated AS (SELECT * FROM store_days WHERE store_id IS NOT NULL AND date IS NOT NULL),
week AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday_no,
        unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
            AS weekday
),
slots AS (
    SELECT store_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday_no
    FROM (SELECT DISTINCT store_id FROM dated)
)
SELECT s.store_id, weekday_no, weekday, count(date) AS n_rows,
    avg((open = 1)::INTEGER) AS open_share, avg(sales) AS mean_sales,
    avg(sales) FILTER (open = 1) AS mean_open_sales
FROM slots s
JOIN week USING (weekday_no)
LEFT JOIN dated d ON d.store_id = s.store_id AND isodow(d.date) = weekday_no
GROUP BY ALL
