SELECT p.*, m.competition_distance
FROM store_days p LEFT JOIN store_meta m ON p.store_id IS NOT DISTINCT FROM m.store_id
