-- The rows of the six tables after each of two runs, as managed ORC tables.
-- uses: stg_laps_append, int_laps_append, mart_tyre_strategy_append, mart_race_summary_append, mart_driver_race_pace
WITH held (model, driver, after_first, after_second) AS (
    SELECT 'raw_laps', driver, true, true FROM raw_laps
    UNION ALL SELECT 'raw_laps', driver, false, true FROM raw_laps_next
    UNION ALL SELECT 'stg_laps', driver, run_number = 1, true FROM stg_laps_append
    UNION ALL SELECT 'int_laps_enriched', driver, run_number = 1, true FROM int_laps_append
    UNION ALL SELECT 'mart_tyre_strategy', driver, run_number = 1, true FROM mart_tyre_strategy_append
    UNION ALL SELECT 'mart_race_summary', driver, run_number = 1, true FROM mart_race_summary_append
    UNION ALL SELECT 'mart_driver_race_pace', driver, true, false FROM mart_driver_race_pace
    UNION ALL SELECT 'mart_driver_race_pace', driver, false, true
    FROM (<<mart_driver_race_pace with int_laps_enriched = int_laps_append>>)
)
SELECT model, split_part(model, '_', 1) AS layer, 'orc' AS table_format, true AS is_managed,
    count(*) FILTER (after_first) AS rows_run_1,
    count(*) FILTER (after_second) AS rows_run_2,
    count(DISTINCT driver) FILTER (after_second) AS drivers
FROM unnest([
    'raw_laps', 'stg_laps', 'int_laps_enriched', 'mart_driver_race_pace', 'mart_tyre_strategy', 'mart_race_summary'
]) AS deployed (model)
LEFT JOIN held USING (model)
GROUP BY model
