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
)
SELECT dataset, m.column_name, ordinal_position::INTEGER AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
        AS data_type,
    n_rows - n_missing AS n_present, n_missing
FROM missing m
JOIN (
    SELECT 'store_days' AS dataset, count(*) AS n_rows, 8 AS n_columns FROM store_days
    UNION ALL SELECT 'future_days', count(*), 7 FROM future_days
    UNION ALL SELECT 'store_meta', count(*), 4 FROM store_meta
) USING (dataset)
JOIN information_schema.columns c ON c.table_name = dataset AND c.column_name = m.column_name
