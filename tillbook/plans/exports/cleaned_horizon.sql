SELECT * REPLACE (if(store_id = 'store_379' AND open IS NULL, 1, open) AS open) FROM future_days
