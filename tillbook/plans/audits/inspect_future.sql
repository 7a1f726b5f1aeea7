WITH sizes AS (
    SELECT store_id, count(date) AS n_obs FROM future_days WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT count(*) AS n_rows, 7 AS n_columns,
    min(date) AS start_date, max(date) AS end_date, count(DISTINCT date) AS n_dates,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM future_days)) AS duplicate_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id, date FROM future_days))
        AS duplicate_keys,
    count(DISTINCT store_id) AS n_stores,
    (SELECT count(*) FROM sizes WHERE n_obs = (SELECT max(n_obs) FROM sizes)) AS n_complete,
    count(*) - count(customers) AS customers_missing,
    count(*) - count(open) AS open_missing
FROM future_days
