WITH panels AS (
    SELECT true AS past, * FROM store_days SEMI JOIN future_days USING (store_id)
    UNION ALL BY NAME
    SELECT false AS past, * FROM future_days SEMI JOIN store_days USING (store_id)
),
cells AS (
    SELECT past, store_id,
        unnest(['open', 'promo', 'state_holiday', 'school_holiday']) AS column_name,
        unnest([open::VARCHAR, promo::VARCHAR, state_holiday, school_holiday::VARCHAR]) AS value
    FROM panels
),
counts AS (
    SELECT store_id, column_name, value,
        count(value) FILTER (past) AS h, count(value) FILTER (NOT past) AS f
    FROM cells
    GROUP BY store_id, column_name, value
),
shares AS (
    SELECT *, h / nullif(sum(h) OVER flag, 0) - f / nullif(sum(f) OVER flag, 0) AS difference
    FROM counts
    WINDOW flag AS (PARTITION BY store_id, column_name)
)
SELECT store_id, column_name, sum(h)::BIGINT AS n_history, sum(f)::BIGINT AS n_future,
    sum(abs(difference)) / 2 AS shift
FROM shares
GROUP BY ALL
