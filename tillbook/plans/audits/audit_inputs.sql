WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
),
shapes AS (
    SELECT 'store_days' AS dataset, count(*) AS n_rows, 8 AS n_columns FROM store_days
    UNION ALL SELECT 'future_days', count(*), 7 FROM future_days
    UNION ALL SELECT 'store_meta', count(*), 4 FROM store_meta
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
sets AS (
    SELECT dataset, (
        SELECT list(store_id ORDER BY store_id) FROM ids WHERE ids.dataset = t.dataset
    ) AS members
    FROM (VALUES ('store_days'), ('future_days'), ('store_meta')) t(dataset)
),
pairs AS (
    SELECT a.dataset AS left_name, b.dataset AS right_name,
        a.members IS NOT DISTINCT FROM b.members AS is_equal
    FROM sets a JOIN sets b ON a.dataset <> b.dataset
    WHERE a.dataset = 'store_days' OR b.dataset = 'store_meta'
),
gaps AS (
    SELECT store_id, max(date) - min(date) + 1 - count(DISTINCT date) AS missing_days
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT 'rows' AS check_name, dataset, 'all' AS subject, n_rows AS value FROM shapes
UNION ALL SELECT 'columns', dataset, 'all', n_columns FROM shapes
UNION ALL SELECT 'stores', dataset, 'all', coalesce(len(members), 0) FROM sets
UNION ALL SELECT 'missing', dataset, column_name, n_missing FROM missing WHERE n_missing > 0
UNION ALL SELECT 'same_stores', left_name, right_name, is_equal::BIGINT FROM pairs
UNION ALL
SELECT 'first_date', 'store_days', 'all', strftime(min(date), '%Y%m%d')::BIGINT FROM store_days
UNION ALL
SELECT 'last_date', 'store_days', 'all', strftime(max(date), '%Y%m%d')::BIGINT FROM store_days
UNION ALL SELECT 'gaps', 'store_days', missing_days::VARCHAR, count(*) FROM gaps GROUP BY 3
