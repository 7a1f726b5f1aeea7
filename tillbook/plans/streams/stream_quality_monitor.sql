SELECT received_at::DATE AS received_date, hour(received_at)::INTEGER AS received_hour,
    count(*) AS n_deliveries,
    count(DISTINCT report_id) AS n_reports,
    count(DISTINCT report_id) FILTER (
        store_id IS NULL OR date IS NULL OR sales IS NULL OR customers IS NULL OR open IS NULL
        OR promo IS NULL OR state_holiday IS NULL OR school_holiday IS NULL
    ) AS n_incomplete,
    count(DISTINCT report_id) FILTER (
        open = 0 AND (sales IS DISTINCT FROM 0 OR customers IS DISTINCT FROM 0)
    ) AS n_closed_violations,
    count(DISTINCT report_id) FILTER (received_at::DATE - date > 1) AS n_late
FROM day_reports
GROUP BY ALL
