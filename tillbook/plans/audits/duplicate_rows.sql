WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
)
SELECT 'store_days' AS dataset,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_days)) AS n_duplicates
FROM store_days
UNION ALL
SELECT 'future_days' AS dataset,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM future_days)) AS n_duplicates
FROM future_days
UNION ALL
SELECT 'store_meta' AS dataset,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listed)) AS n_duplicates
FROM listed
