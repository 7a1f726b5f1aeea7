WITH cells AS (
    SELECT 'store_days' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT open, promo, school_holiday FROM store_days)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'future_days' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT open, promo, school_holiday FROM future_days)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_meta' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT store_type, assortment FROM store_meta)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT dataset, column_name, value, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY dataset, column_name) AS total
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY dataset, column_name, value
),
rounded AS (
    SELECT *, n * 10000 // total AS whole, n * 10000 % total AS rest,
        whole + (2 * rest > total OR (2 * rest = total AND whole % 2 = 1))::INTEGER AS parts
    FROM counts
)
SELECT dataset, column_name, value, n / total AS share,
    CASE
        WHEN dataset = 'store_days' AND column_name = 'open' THEN parts / 100
        WHEN dataset = 'store_meta' THEN parts / 10000
        ELSE n / total
    END AS shown
FROM rounded
