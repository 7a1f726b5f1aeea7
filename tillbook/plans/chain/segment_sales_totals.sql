SELECT grouping(store_type, assortment, promo)::INTEGER AS totalled, store_type, assortment, promo,
    count(*) AS n_rows, count(DISTINCT h.store_id) AS n_stores,
    sum(sales)::BIGINT AS total_sales, avg(sales) AS mean_sales
FROM store_days h LEFT JOIN store_meta m ON h.store_id IS NOT DISTINCT FROM m.store_id
WHERE open = 1 AND sales IS NOT NULL
GROUP BY CUBE (store_type, assortment, promo)
HAVING count(*) > 0
