SELECT store_id, count(date) AS n_obs FROM future_days WHERE store_id IS NOT NULL GROUP BY ALL
