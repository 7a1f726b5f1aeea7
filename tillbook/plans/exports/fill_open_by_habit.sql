WITH habits AS (
    SELECT store_id, isodow(date) AS weekday, (avg(open) >= 0.5)::INTEGER AS habit
    FROM store_days
    WHERE open IN (0, 1)
    GROUP BY ALL
)
SELECT f.* REPLACE (coalesce(f.open, habit) AS open),
    f.open IS NULL AND habit IS NOT NULL AS was_filled
FROM future_days f LEFT JOIN habits h ON h.store_id = f.store_id AND h.weekday = isodow(f.date)
