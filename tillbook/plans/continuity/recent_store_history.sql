SELECT (row_number() OVER (ORDER BY date, open, sales, promo)
        - greatest(count(*) OVER () - 30, 0))::INTEGER AS ordinal,
    date, open, sales, promo
FROM store_days
WHERE store_id = 'store_379' AND date IS NOT NULL
QUALIFY ordinal >= 1
