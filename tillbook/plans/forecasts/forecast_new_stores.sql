WITH planned AS (SELECT * FROM future_days WHERE store_id IS NOT NULL AND date IS NOT NULL),
segments AS (
    SELECT store_id, min([store_type, assortment]) AS segment
    FROM store_meta
    WHERE store_type IS NOT NULL AND assortment IS NOT NULL
    GROUP BY ALL
),
training AS (
    SELECT *
    FROM store_days LEFT JOIN segments USING (store_id)
    WHERE open = 1 AND store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
),
newcomers AS (
    SELECT *,
        (SELECT avg(sales) FROM training t WHERE isodow(t.date) = isodow(p.date)) AS chain_mean,
        (
            SELECT avg(sales) FROM training t
            WHERE isodow(t.date) = isodow(p.date) AND t.promo = p.promo AND t.segment = s.segment
        ) AS segment_mean
    FROM planned p LEFT JOIN segments s USING (store_id)
    WHERE store_id NOT IN (SELECT store_id FROM training)
)
SELECT store_id, date, if(open = 0, 0, coalesce(segment_mean, chain_mean)) AS forecast,
    CASE WHEN open = 0 THEN 'closed' WHEN segment_mean IS NULL THEN 'chain' ELSE 'segment' END
        AS basis
FROM newcomers
