WITH daily AS (
    SELECT store_id, date, avg(sales) AS sales
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL AND open = 1
    GROUP BY ALL
),
cuts AS (
    SELECT store_id, date AS shift_date,
        count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
        avg(sales) OVER earlier AS mean_before, avg(sales) OVER later AS mean_after,
        (n_before * var_pop(sales) OVER earlier + n_after * var_pop(sales) OVER later)
            / var_pop(sales) OVER store AS cost
    FROM daily
    WINDOW store AS (PARTITION BY store_id),
        earlier AS (store ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (store ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY n_before >= 28 AND n_after >= 28 AND min(sales) OVER store < max(sales) OVER store
)
SELECT * EXCLUDE (cost)
FROM cuts
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY round(cost, 9), shift_date) = 1
