WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance)
    FROM store_meta
),
stores AS (
    SELECT store_id, count(*) AS n_listings, min(store_type) AS store_type,
        min(assortment) AS assortment,
        coalesce(min(competition_distance), (SELECT median(competition_distance) FROM listed))
            AS competition_distance
    FROM (SELECT DISTINCT * FROM listed)
    GROUP BY store_id
),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY store_id, date) AS n_versions
    FROM (SELECT *, count(*) AS copies FROM store_days GROUP BY ALL)
),
judged AS (
    SELECT *, CASE
        WHEN store_id IS NULL OR date IS NULL THEN 'missing_key'
        WHEN nth > 0 THEN 'copy'
        WHEN n_versions > 1 THEN 'conflict'
        WHEN n_listings IS NULL THEN 'unlisted_store'
        WHEN n_listings > 1 THEN 'ambiguous_store'
        WHEN open = 0 AND (sales IS DISTINCT FROM 0 OR customers IS DISTINCT FROM 0)
            THEN 'closed_with_sales'
        WHEN sales IS NULL OR customers IS NULL OR open IS NULL OR promo IS NULL
            OR state_holiday IS NULL OR school_holiday IS NULL THEN 'missing_value'
        ELSE 'published'
    END AS verdict
    FROM (SELECT *, unnest(range(copies)) AS nth FROM versions) LEFT JOIN stores USING (store_id)
)
SELECT store_id, date, sales, customers, open, promo, state_holiday, school_holiday,
    if(verdict = 'published', store_type, NULL) AS store_type,
    if(verdict = 'published', assortment, NULL) AS assortment,
    if(verdict = 'published', competition_distance, NULL) AS competition_distance,
    verdict
FROM judged
