WITH winners AS (
    SELECT *
    FROM day_reports
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, date ORDER BY received_at DESC, report_id DESC
    ) = 1
),
versions AS (
    SELECT store_id, date, count(DISTINCT report_id) AS n_versions FROM day_reports GROUP BY ALL
)
SELECT store_id, date, sales, customers, open, promo, state_holiday, school_holiday, report_id,
    n_versions
FROM winners JOIN versions USING (store_id, date)
