WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
),
strategies AS (
    SELECT unnest(['none', 'median', 'max', 'special']) AS strategy,
        unnest([NULL, median(competition_distance), max(competition_distance), -1]) AS fill_value
    FROM listed
),
filled AS (
    SELECT *, coalesce(competition_distance, fill_value) AS distance
    FROM (SELECT *, unnest(['none', 'median', 'max', 'special']) AS strategy FROM listed)
    JOIN strategies USING (strategy)
),
links AS (
    SELECT strategy,
        CASE WHEN min(sales) < max(sales) AND min(distance) < max(distance)
            THEN corr(sales, distance) END AS r
    FROM store_days h JOIN filled m ON h.store_id IS NOT DISTINCT FROM m.store_id
    WHERE sales IS NOT NULL AND distance IS NOT NULL
    GROUP BY strategy
)
SELECT strategy, fill_value, count(distance) - count(competition_distance) AS n_filled,
    avg(distance) AS mean_distance, min(r) AS r_sales
FROM strategies
LEFT JOIN (SELECT strategy, competition_distance, distance FROM filled) USING (strategy)
LEFT JOIN links USING (strategy)
GROUP BY ALL
