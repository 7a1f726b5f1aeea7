SELECT min(competition_distance) AS min, max(competition_distance) AS max
FROM store_meta
WHERE NOT isnan(competition_distance)
