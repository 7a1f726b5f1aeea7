WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
),
cleaned AS (
    SELECT * REPLACE (
        coalesce(competition_distance, median(competition_distance) OVER ()) AS competition_distance
    )
    FROM listed
),
filled AS (
    SELECT * REPLACE (if(store_id = 'store_379' AND open IS NULL, 1, open) AS open) FROM future_days
)
SELECT p.*, m.* EXCLUDE (store_id)
FROM filled p LEFT JOIN cleaned m ON p.store_id IS NOT DISTINCT FROM m.store_id
