WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
),
missing AS (
    SELECT 'store_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM store_days)
    UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'future_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM future_days)
    UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_meta' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM listed)
    UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
),
ids AS (
    SELECT 'store_days' AS dataset, store_id FROM store_days
    UNION SELECT 'future_days', store_id FROM future_days
    UNION SELECT 'store_meta', store_id FROM store_meta
),
copies(dataset, n_duplicates) AS (
    SELECT 'store_days', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_days))
    FROM store_days
    UNION ALL
    SELECT 'future_days', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM future_days))
    FROM future_days
    UNION ALL
    SELECT 'store_meta', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listed))
    FROM listed
)
SELECT dataset,
    (SELECT count(*) FROM ids WHERE ids.dataset = copies.dataset) AS n_keys,
    (SELECT sum(n_missing)::BIGINT FROM missing WHERE missing.dataset = copies.dataset)
        AS null_cells,
    n_duplicates
FROM copies
