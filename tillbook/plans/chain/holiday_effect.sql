SELECT state_holiday, avg(sales) AS mean_sales, median(sales) AS median_sales,
    stddev_samp(sales) AS std_sales, count(sales) AS count
FROM store_days
WHERE state_holiday IS NOT NULL
GROUP BY ALL
