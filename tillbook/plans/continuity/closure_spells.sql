WITH dated AS (SELECT * FROM store_days WHERE store_id IS NOT NULL AND date IS NOT NULL),
closed AS (
    SELECT *, date - row_number() OVER (PARTITION BY store_id ORDER BY date)::INTEGER AS run
    FROM (
        SELECT store_id, date FROM dated WHERE open = 0
        EXCEPT SELECT store_id, date FROM dated WHERE open = 1
    )
),
spells AS (
    SELECT store_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS n_days
    FROM closed
    GROUP BY store_id, run
    HAVING n_days >= 7
)
SELECT spells.*,
    avg(sales) FILTER (open = 1 AND start_date - date BETWEEN 1 AND 14) AS sales_before,
    avg(sales) FILTER (open = 1 AND date - end_date BETWEEN 1 AND 14) AS sales_after
FROM spells JOIN dated USING (store_id)
GROUP BY ALL
