WITH dated AS (SELECT * FROM store_days WHERE store_id IS NOT NULL AND date IS NOT NULL),
calendar AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM dated
    GROUP BY store_id
),
absent AS (
    SELECT *, date - row_number() OVER (PARTITION BY store_id ORDER BY date)::INTEGER AS run
    FROM calendar ANTI JOIN dated USING (store_id, date)
)
SELECT store_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INTEGER AS n_days
FROM absent
GROUP BY store_id, run
