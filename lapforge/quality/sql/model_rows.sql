-- The rows of all five built tables, each under its table's name.
-- uses: stg_laps, int_laps_enriched, mart_driver_race_pace, mart_tyre_strategy, mart_race_summary
SELECT 'stg_laps' AS model, * FROM stg_laps
UNION ALL BY NAME
SELECT 'int_laps_enriched' AS model, * FROM int_laps_enriched
UNION ALL BY NAME
SELECT 'mart_driver_race_pace' AS model, * FROM mart_driver_race_pace
UNION ALL BY NAME
SELECT 'mart_tyre_strategy' AS model, * FROM mart_tyre_strategy
UNION ALL BY NAME
SELECT 'mart_race_summary' AS model, * FROM mart_race_summary
