WITH listed AS (
    SELECT * REPLACE (
        if(isnan(competition_distance), NULL, competition_distance) AS competition_distance
    )
    FROM store_meta
)
SELECT count(*) AS n_rows, 4 AS n_columns,
    (SELECT count(*) FROM (SELECT DISTINCT store_id FROM listed)) AS n_stores,
    4 * count(*) - count(store_id) - count(store_type) - count(assortment)
        - count(competition_distance) AS missing_cells,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listed)) AS duplicate_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id FROM listed)) AS duplicate_ids,
    min(competition_distance) AS min_distance, max(competition_distance) AS max_distance,
    (SELECT count(*) FROM (SELECT store_id FROM store_days EXCEPT SELECT store_id FROM listed))
        AS history_unlisted,
    (SELECT count(*) FROM (SELECT store_id FROM future_days EXCEPT SELECT store_id FROM listed))
        AS future_unlisted,
    (SELECT count(*) FROM (SELECT store_id FROM listed EXCEPT SELECT store_id FROM store_days))
        AS listed_without_history
FROM listed
