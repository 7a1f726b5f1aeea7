SELECT promo,
    CASE promo WHEN 0 THEN 'No Promotion' WHEN 1 THEN 'Promotion' ELSE promo::VARCHAR END AS label,
    avg(sales) AS mean_sales
FROM store_days
WHERE promo IS NOT NULL
GROUP BY ALL
