-- Doubling the values keeps the widened range of a constant column whole.
WITH doubled AS (SELECT 2 * sales::HUGEINT AS value FROM store_days WHERE sales IS NOT NULL),
bins AS (
    SELECT min(value) - (min(value) = max(value))::INTEGER AS lo,
        max(value) + (min(value) = max(value))::INTEGER AS hi,
        unnest(range(50))::INTEGER AS bin
    FROM doubled
    HAVING count(*) > 0
)
SELECT bin,
    (lo + bin * (hi - lo) / 50) / 2 AS bin_start,
    (lo + (bin + 1) * (hi - lo) / 50) / 2 AS bin_end,
    coalesce(sum(n), 0)::BIGINT AS count
FROM bins
LEFT JOIN (SELECT value, count(*) AS n FROM doubled GROUP BY ALL)
    ON 50 * (value - lo) >= bin * (hi - lo)
    AND (50 * (value - lo) < (bin + 1) * (hi - lo) OR bin = 49)
GROUP BY ALL
