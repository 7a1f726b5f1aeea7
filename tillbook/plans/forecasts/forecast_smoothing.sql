-- A state holds the seven weekday terms and then the level; a day holds its weekday and sales.
WITH daily AS (
    SELECT store_id, date, avg(sales) AS sales
    FROM store_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL AND open = 1
    GROUP BY ALL
),
planned AS (
    SELECT store_id, date, bool_and(open IS NOT DISTINCT FROM 0) AS closed
    FROM future_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT store_id, list([isodow(date), sales] ORDER BY date) AS days,
        [0, 0, 0, 0, 0, 0, 0, arg_min(sales, date)] AS initial
    FROM daily
    GROUP BY store_id
),
states AS (
    SELECT store_id, list_reduce([initial] || days, lambda state, day: list_transform(
        state,
        lambda part, place: part + (day[2] - state[8] - state[day[1]::INTEGER])
            * CASE place WHEN 8 THEN 0.05 WHEN day[1] THEN 0.1 ELSE 0 END
    )) AS final
    FROM series
)
SELECT store_id, date,
    CASE WHEN closed THEN 0
        WHEN final IS NOT NULL THEN greatest(final[8] + final[isodow(date)], 0) END AS forecast
FROM planned LEFT JOIN states USING (store_id)
