WITH planned AS (
    SELECT store_id, date, isodow(date) AS weekday, bool_and(open IS NOT DISTINCT FROM 0) AS closed
    FROM future_days
    GROUP BY ALL
),
means AS (
    SELECT store_id, isodow(date) AS weekday, avg(sales) AS mean
    FROM store_days
    WHERE open = 1
    GROUP BY ALL
),
latest AS (
    SELECT * FROM day_reports
    QUALIFY row_number() OVER (
        PARTITION BY store_id, date ORDER BY received_at DESC, report_id DESC) = 1
),
scored AS (
    SELECT *, if(closed, 0, mean) AS forecast
    FROM planned LEFT JOIN means USING (store_id, weekday) JOIN latest USING (store_id, date)
)
SELECT store_id, count(*) AS n_days, sum(forecast) AS forecast_sales,
    sum(sales)::BIGINT AS actual_sales, avg(abs(sales - forecast)) AS mae,
    sum(abs(sales - forecast)) / nullif(sum(abs(sales)), 0) AS wape,
    count(*) FILTER (open = closed::INTEGER) AS n_off_plan
FROM scored
WHERE sales IS NOT NULL AND forecast IS NOT NULL
GROUP BY store_id
