WITH week AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday_no,
        unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
            AS weekday
),
scoped AS (
    SELECT 'all' AS scope, * FROM store_days
    UNION ALL SELECT 'open', * FROM store_days WHERE open = 1
)
SELECT 'weekday' AS chart, w.scope, weekday AS label, weekday_no AS ordinal, avg(sales) AS value
FROM (SELECT *, unnest(['all', 'open']) AS scope FROM week) w
LEFT JOIN scoped s ON s.scope = w.scope AND isodow(date) = weekday_no
GROUP BY w.scope, weekday, weekday_no
UNION ALL
SELECT 'promo', scope,
    CASE promo WHEN 0 THEN 'No Promotion' WHEN 1 THEN 'Promotion' ELSE promo::VARCHAR END,
    row_number() OVER (PARTITION BY scope ORDER BY promo)::INTEGER, avg(sales)
FROM scoped
WHERE promo IS NOT NULL
GROUP BY scope, promo
UNION ALL
SELECT 'state_holiday', scope, state_holiday,
    row_number() OVER (PARTITION BY scope ORDER BY state_holiday)::INTEGER, avg(sales)
FROM scoped
WHERE state_holiday IS NOT NULL
GROUP BY scope, state_holiday
UNION ALL
SELECT 'correlation', 'all', 'customers', 1,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
FROM (SELECT customers AS x, sales AS y FROM store_days)
WHERE x IS NOT NULL AND y IS NOT NULL
