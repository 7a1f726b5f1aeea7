WITH ids AS (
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
)
SELECT * FROM pairs
