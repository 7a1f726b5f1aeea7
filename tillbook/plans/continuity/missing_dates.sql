WITH dated AS (SELECT * FROM store_days WHERE store_id IS NOT NULL AND date IS NOT NULL),
calendar AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM dated
    GROUP BY store_id
)
SELECT store_id, date AS missing_date FROM calendar ANTI JOIN dated USING (store_id, date)
