-- What each built table holds per race.
-- uses: stg_laps, int_laps_enriched, mart_driver_race_pace, mart_tyre_strategy, mart_race_summary
SELECT model, year, round_number, count(*) AS row_count, count(DISTINCT driver) AS drivers,
    min(lap_time_sec) AS fastest_lap_sec, max(loaded_at) AS loaded_at
FROM (
    SELECT 'stg_laps' AS model, year, round_number, driver, lap_time_sec, loaded_at
    FROM stg_laps
    UNION ALL
    SELECT 'int_laps_enriched' AS model, year, round_number, driver, lap_time_sec, loaded_at
    FROM int_laps_enriched
    UNION ALL
    SELECT 'mart_driver_race_pace' AS model, year, round_number, driver, fastest_lap_sec, loaded_at
    FROM mart_driver_race_pace
    UNION ALL
    SELECT 'mart_tyre_strategy' AS model, year, round_number, driver, fastest_lap_sec, loaded_at
    FROM mart_tyre_strategy
    UNION ALL
    SELECT 'mart_race_summary' AS model, year, round_number, driver, fastest_lap_sec, loaded_at
    FROM mart_race_summary
)
GROUP BY ALL
