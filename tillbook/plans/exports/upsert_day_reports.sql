WITH winners AS (
    SELECT *
    FROM day_reports
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, date ORDER BY received_at DESC, report_id DESC
    ) = 1
)
SELECT *, 'kept' AS action, NULL::BIGINT AS report_id
FROM store_days ANTI JOIN winners USING (store_id, date)
UNION ALL
SELECT store_id, date, sales, customers, open, promo, state_holiday, school_holiday,
    CASE WHEN EXISTS (FROM store_days s WHERE s.store_id = w.store_id AND s.date = w.date)
        THEN 'updated' ELSE 'inserted' END,
    report_id
FROM winners w
