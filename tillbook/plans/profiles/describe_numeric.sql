WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
),
cells AS (
    SELECT 'store_days' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::DOUBLE
        FROM (SELECT sales, customers, open, promo, school_holiday FROM store_days)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_meta' AS dataset, *
    FROM (
        SELECT COLUMNS(*)::DOUBLE
        FROM (SELECT competition_distance FROM listed)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
described(dataset, column_name) AS (
    SELECT 'store_days', unnest(['sales', 'customers', 'open', 'promo', 'school_holiday'])
    UNION ALL SELECT 'store_meta', 'competition_distance'
)
SELECT dataset, column_name, count(value) AS count,
    avg(value) AS mean, stddev_samp(value) AS std, min(value)::DOUBLE AS min,
    quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value)::DOUBLE AS max
FROM described LEFT JOIN cells USING (dataset, column_name)
GROUP BY ALL
