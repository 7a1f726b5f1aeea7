WITH unlisted AS (
    SELECT dataset, store_id, count(*) AS n_rows
    FROM (
        SELECT 'store_days' AS dataset, store_id FROM store_days
        UNION ALL SELECT 'future_days', store_id FROM future_days
    ) ANTI JOIN store_meta USING (store_id)
    GROUP BY ALL
)
SELECT u.*, min(m.store_id) AS listed_id, count(DISTINCT m.store_id) AS n_spellings
FROM unlisted u
JOIN store_meta m ON strip_accents(lower(regexp_replace(
        split_part(u.store_id, '(', 1), '^[\t-\r\p{Z}]+|[\t-\r\p{Z}]+$', '', 'g')))
    = strip_accents(lower(regexp_replace(
        split_part(m.store_id, '(', 1), '^[\t-\r\p{Z}]+|[\t-\r\p{Z}]+$', '', 'g')))
GROUP BY ALL
