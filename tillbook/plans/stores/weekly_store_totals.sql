SELECT store_id, date_trunc('week', date)::DATE AS week_start,
    isoyear(date)::INTEGER AS iso_year, week(date)::INTEGER AS iso_week,
    count(DISTINCT date)::INTEGER AS n_days,
    (count(DISTINCT date) FILTER (open = 1))::INTEGER AS open_days,
    (count(DISTINCT date) FILTER (promo = 1))::INTEGER AS promo_days,
    coalesce(sum(sales), 0)::BIGINT AS sales, coalesce(sum(customers), 0)::BIGINT AS customers
FROM store_days
WHERE store_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
