WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
),
variables AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS place,
        unnest(['sales', 'customers', 'promo', 'school_holiday', 'competition_distance']) AS name
),
joined AS (
    SELECT [sales, customers, promo, school_holiday, competition_distance] AS figures,
        unnest([1, 2, 3, 4, 5]) AS i
    FROM store_days h LEFT JOIN listed m ON h.store_id IS NOT DISTINCT FROM m.store_id
),
found AS (
    SELECT i, j, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM (
        SELECT i, figures[i] AS x, unnest([1, 2, 3, 4, 5]) AS j, unnest(figures) AS y FROM joined
    )
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY i, j
),
matrix AS (
    SELECT a.name AS col_x, b.name AS col_y, if(a.place = b.place, round(r), r) AS r
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS other FROM variables) a
    JOIN variables b ON b.place = a.other
    LEFT JOIN found ON i = a.place AND j = b.place
)
SELECT * FROM matrix
