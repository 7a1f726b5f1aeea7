SELECT state_holiday, avg(sales) AS mean_sales
FROM store_days
WHERE state_holiday IS NOT NULL
GROUP BY ALL
