SELECT row_number() OVER (
    ORDER BY store_id, date, sales, customers, open, promo, state_holiday, school_holiday
) AS ordinal, *
FROM store_days
