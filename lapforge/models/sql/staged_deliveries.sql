-- The loaded laps and the next delivery, typed together.
WITH both_deliveries AS (SELECT * FROM raw_laps UNION ALL BY NAME SELECT * FROM raw_laps_next)
SELECT * FROM (<<stg_laps with raw_laps = both_deliveries>>)
