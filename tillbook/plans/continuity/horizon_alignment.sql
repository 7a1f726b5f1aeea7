WITH days AS (
    SELECT store_id, date AS past, NULL::DATE AS planned FROM store_days
    UNION ALL SELECT store_id, NULL, date FROM future_days
)
SELECT store_id, max(past) AS history_end, min(planned) AS future_start, max(planned) AS future_end,
    count(planned) AS n_obs, count(DISTINCT planned) AS n_dates,
    (future_start - history_end)::INTEGER AS lead_days,
    coalesce(lead_days = 1 AND n_dates = (SELECT count(DISTINCT date) FROM future_days), false)
        AS aligned
FROM days
WHERE store_id IS NOT NULL
GROUP BY store_id
