WITH sizes AS (
    SELECT store_id, count(date) AS n_obs FROM future_days WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT count(*) AS n_stores,
    avg(n_obs) AS mean, stddev_samp(n_obs) AS std, min(n_obs)::DOUBLE AS min,
    quantile_cont(n_obs, 0.25) AS p25, median(n_obs) AS p50, quantile_cont(n_obs, 0.75) AS p75,
    max(n_obs)::DOUBLE AS max,
    count(*) FILTER (n_obs = (SELECT max(n_obs) FROM sizes)) AS n_complete
FROM sizes
