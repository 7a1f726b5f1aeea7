WITH cells AS (
    SELECT 'store_days' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT open, promo, state_holiday, school_holiday FROM store_days)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'future_days' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT open, promo, state_holiday, school_holiday FROM future_days)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_meta' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT store_type, assortment FROM store_meta)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name, value, count(*) AS count,
    row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, value)::INTEGER
        AS ordinal
FROM cells
WHERE value IS NOT NULL OR (dataset = 'store_days' AND column_name = 'state_holiday')
GROUP BY dataset, column_name, value
