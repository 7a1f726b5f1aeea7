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
reports AS (SELECT DISTINCT * EXCLUDE (received_at) FROM day_reports)
SELECT p.*, m.* EXCLUDE (store_id)
FROM reports p LEFT JOIN cleaned m ON p.store_id IS NOT DISTINCT FROM m.store_id
