WITH trading AS (
    SELECT * FROM store_days WHERE open = 1 AND store_id IS NOT NULL AND sales IS NOT NULL
)
SELECT store_id, count(*) AS count,
    avg(sales) AS mean, stddev_samp(sales) AS std, min(sales)::DOUBLE AS min,
    quantile_cont(sales, 0.25) AS p25, median(sales) AS p50, quantile_cont(sales, 0.75) AS p75,
    max(sales)::DOUBLE AS max,
    rank() OVER (ORDER BY median(sales) DESC) AS median_rank
FROM trading
GROUP BY store_id
