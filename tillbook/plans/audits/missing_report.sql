WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
),
missing AS (
    SELECT 'store_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM store_days)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'future_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM future_days)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_meta' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM listed)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
)
SELECT * FROM missing WHERE null_count > 0
