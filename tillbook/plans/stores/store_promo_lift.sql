WITH used AS (
    SELECT *, avg(sales) FILTER (promo = 0) OVER (PARTITION BY store_id, isodow(date)) AS baseline
    FROM store_days
    WHERE open = 1 AND promo IN (0, 1)
        AND store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
)
SELECT store_id, count(*) FILTER (promo = 1) AS n_promo, count(*) FILTER (promo = 0) AS n_base,
    avg(sales) FILTER (promo = 1) AS mean_promo, avg(sales) FILTER (promo = 0) AS mean_base,
    CASE WHEN mean_base > 0 THEN mean_promo / mean_base END AS ratio,
    CASE WHEN sum(baseline) FILTER (promo = 1) > 0 THEN
        sum(sales) FILTER (promo = 1 AND baseline IS NOT NULL) / sum(baseline) FILTER (promo = 1)
    END AS matched_ratio
FROM used
GROUP BY store_id
