WITH counts(column_name, value, n) AS (
    SELECT 'store_id', store_id, count(*) FROM store_days WHERE store_id IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'state_holiday', state_holiday, count(*)
    FROM store_days WHERE state_holiday IS NOT NULL GROUP BY 2
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS count, count(value) AS n_unique,
    first(value ORDER BY n DESC, value) AS top, max(n) AS freq
FROM (VALUES ('store_id'), ('state_holiday')) t(column_name) LEFT JOIN counts USING (column_name)
GROUP BY ALL
