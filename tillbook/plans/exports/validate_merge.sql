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
history AS (
    SELECT p.*, m.* EXCLUDE (store_id)
    FROM store_days p LEFT JOIN cleaned m ON p.store_id IS NOT DISTINCT FROM m.store_id
),
horizon AS (
    SELECT p.*, m.* EXCLUDE (store_id)
    FROM filled p LEFT JOIN cleaned m ON p.store_id IS NOT DISTINCT FROM m.store_id
),
missing AS (
    SELECT 'store_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM history)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'future_days' AS dataset, *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM horizon)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
),
shapes(dataset, names, rows_before, rows_after) AS (
    SELECT 'store_days',
        string_split('store_id,date,sales,customers,open,promo,state_holiday,school_holiday', ','),
        (SELECT count(*) FROM store_days), (SELECT count(*) FROM history)
    UNION ALL
    SELECT 'future_days',
        string_split('store_id,date,customers,open,promo,state_holiday,school_holiday', ','),
        (SELECT count(*) FROM future_days), (SELECT count(*) FROM horizon)
)
SELECT dataset, column_name,
    list_position(names || ['store_type', 'assortment', 'competition_distance'], column_name)
        AS ordinal,
    NOT list_contains(names, column_name) AS is_new,
    null_count, rows_before, len(names)::INTEGER AS columns_before,
    rows_after, len(names)::INTEGER + 3 AS columns_after
FROM missing JOIN shapes USING (dataset)
