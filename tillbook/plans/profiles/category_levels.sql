WITH cells AS (
    SELECT 'store_days' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT store_id, state_holiday FROM store_days)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'future_days' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT store_id, state_holiday FROM future_days)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_meta' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT store_id, store_type, assortment FROM store_meta)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT *, row_number() OVER (PARTITION BY dataset, column_name ORDER BY value) - 1 AS code
FROM (SELECT DISTINCT dataset, column_name, value FROM cells WHERE value IS NOT NULL)
