WITH trading AS (
    SELECT * FROM store_days WHERE open = 1 AND store_id IS NOT NULL AND sales IS NOT NULL
),
boxes AS (
    SELECT store_id, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3
    FROM trading
    GROUP BY ALL
),
fences AS (
    SELECT store_id, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
    FROM boxes
)
SELECT store_id, date, sales, promo, state_holiday, fence_low, fence_high
FROM trading JOIN fences USING (store_id)
WHERE sales < fence_low OR sales > fence_high
