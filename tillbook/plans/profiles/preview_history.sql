SELECT row_number() OVER (
    ORDER BY date, store_id, sales, customers, open, promo, state_holiday, school_holiday
)::INTEGER AS ordinal, *
FROM store_days
QUALIFY ordinal <= 5
