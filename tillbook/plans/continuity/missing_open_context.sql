WITH lacking AS (
    SELECT store_id, count(*) AS open_missing FROM future_days WHERE open IS NULL GROUP BY ALL
)
SELECT store_id, open_missing,
    (row_number() OVER (PARTITION BY store_id ORDER BY date, open, sales, promo)
        - greatest(count(*) OVER (PARTITION BY store_id) - 30, 0))::INTEGER AS ordinal,
    date, open, sales, promo
FROM store_days JOIN lacking USING (store_id)
WHERE date IS NOT NULL
QUALIFY ordinal >= 1
