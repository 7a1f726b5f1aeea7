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
),
earlier AS (
    SELECT 'store_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM store_days)
    UNPIVOT (missing_before FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'future_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM future_days)
    UNPIVOT (missing_before FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_meta' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM listed)
    UNPIVOT (missing_before FOR column_name IN (COLUMNS(*)))
),
later AS (
    SELECT 'store_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM store_days)
    UNPIVOT (missing_after FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'future_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM filled)
    UNPIVOT (missing_after FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_meta' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM cleaned)
    UNPIVOT (missing_after FOR column_name IN (COLUMNS(*)))
)
SELECT * FROM earlier JOIN later USING (dataset, column_name)
