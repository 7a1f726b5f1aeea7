WITH dated AS (SELECT * FROM store_days WHERE store_id IS NOT NULL AND date IS NOT NULL),
baselines AS (
    SELECT store_id, isodow(date) AS weekday, avg(sales) AS baseline
    FROM dated
    WHERE open = 1 AND state_holiday = '0'
    GROUP BY ALL
)
SELECT state_holiday, count(*) AS n_rows, avg((open = 0)::INTEGER) AS closed_share,
    count(baseline) AS n_compared,
    CASE WHEN sum(baseline) > 0 THEN sum(sales) FILTER (baseline IS NOT NULL) / sum(baseline) END
        AS demand_ratio
FROM dated d
LEFT JOIN baselines b ON b.store_id = d.store_id AND b.weekday = isodow(d.date)
    AND d.open = 1 AND d.sales IS NOT NULL
WHERE state_holiday <> '0'
GROUP BY state_holiday
