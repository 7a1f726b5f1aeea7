SELECT open, min(sales) AS sales_min, max(sales) AS sales_max, avg(sales) AS sales_mean,
    min(customers) AS customers_min, max(customers) AS customers_max,
    avg(customers) AS customers_mean
FROM store_days
WHERE open IS NOT NULL
GROUP BY ALL
