WITH winners AS (
    SELECT *
    FROM day_reports
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, date ORDER BY received_at DESC, report_id DESC
    ) = 1
),
versions AS (
    SELECT store_id, date, sales, 'before' AS stage FROM store_days
    UNION ALL
    SELECT store_id, date, sales, 'kept' FROM store_days ANTI JOIN winners USING (store_id, date)
    UNION ALL
    SELECT store_id, date, sales, 'reported' FROM winners
)
SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS month,
    count(*) FILTER (stage = 'before') AS rows_before,
    count(*) FILTER (stage <> 'before') AS rows_after,
    coalesce(sum(sales) FILTER (stage <> 'before'), 0)::BIGINT AS sales_after,
    bool_or(stage = 'reported') AS rewritten
FROM versions v LEFT JOIN store_meta m ON v.store_id IS NOT DISTINCT FROM m.store_id
GROUP BY ALL
