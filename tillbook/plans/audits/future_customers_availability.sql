SELECT count(*) - count(customers) AS n_missing, count(*) AS n_rows FROM future_days
