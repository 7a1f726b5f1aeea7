WITH week AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday_no,
        unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
            AS weekday
)
SELECT weekday_no, weekday, avg(sales) AS mean_sales
FROM week LEFT JOIN store_days ON isodow(date) = weekday_no
GROUP BY ALL
