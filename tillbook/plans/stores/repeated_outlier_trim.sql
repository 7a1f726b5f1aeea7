WITH RECURSIVE trading AS (
    SELECT * FROM store_days WHERE open = 1 AND store_id IS NOT NULL AND sales IS NOT NULL
),
passes(store_id, n_values, n_rounds, kept) AS (
    SELECT store_id, count(*), 0, list(sales) FROM trading GROUP BY store_id
    UNION ALL
    SELECT store_id, n_values, n_rounds + 1,
        list_filter(kept, lambda value: value BETWEEN low AND high)
    FROM (
        SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
            list_aggregate(kept, 'quantile_cont', 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM passes
    )
    WHERE list_min(kept) < low OR list_max(kept) > high
)
SELECT store_id, n_values, n_rounds, len(kept) AS n_kept, list_min(kept) AS min_kept,
    list_max(kept) AS max_kept, list_avg(kept) AS mean_kept
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY store_id)
