WITH days AS (
    SELECT store_id, date, bool_and(reported) AS added
    FROM (
        SELECT store_id, date, false AS reported FROM store_days
        UNION ALL SELECT store_id, date, true FROM day_reports
    )
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
periods AS (SELECT store_id, min(date) AS since, max(date) AS until FROM store_days GROUP BY ALL)
SELECT store_id, min(date) AS start_date, max(date) AS end_date,
    end_date - start_date + 1 - count(*) AS missing_days,
    count(*) FILTER (added) AS days_added,
    count(*) FILTER (added AND date BETWEEN since AND until) AS gaps_closed
FROM days LEFT JOIN periods USING (store_id)
GROUP BY store_id
