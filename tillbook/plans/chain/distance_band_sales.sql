WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
),
banded AS (
    SELECT store_id, 1
        + (competition_distance > quantile_cont(competition_distance, 0.25) OVER ())::INTEGER
        + (competition_distance > quantile_cont(competition_distance, 0.5) OVER ())::INTEGER
        + (competition_distance > quantile_cont(competition_distance, 0.75) OVER ())::INTEGER
        AS quarter
    FROM listed
)
SELECT coalesce(quarter, 0) AS band, count(*) AS n_rows, count(DISTINCT h.store_id) AS n_stores,
    avg(sales) AS mean_sales, median(sales) AS median_sales
FROM store_days h LEFT JOIN banded m ON h.store_id IS NOT DISTINCT FROM m.store_id
WHERE open = 1 AND sales IS NOT NULL
GROUP BY ALL
