-- Length, pace and degradation per stint and compound.
-- uses: int_laps_enriched
SELECT
    year, round_number, event_name, driver, team, stint, tyre_compound,
    min(lap_number) AS stint_start_lap,
    max(lap_number) AS stint_end_lap,
    any_value(kept) AS stint_lap_count,
    max(tyre_life_laps) AS max_tyre_age,
    min(lap_time_sec) AS fastest_lap_sec,
    avg(lap_time_sec) AS avg_lap_time_sec,
    avg(lap_time_sec) FILTER (stint_lap_number <= 3) AS avg_first_3_laps_sec,
    avg(lap_time_sec) FILTER (stint_lap_number > kept - 3) AS avg_last_3_laps_sec,
    avg_last_3_laps_sec - avg_first_3_laps_sec AS deg_first_to_last_sec,
    avg(lap_time_sec) FILTER (is_green_flag_lap) AS avg_green_flag_lap_sec,
    max(loaded_at) AS loaded_at
FROM (
    SELECT *, CASE WHEN driver IS NOT NULL AND stint IS NOT NULL
        THEN count(lap_number) OVER (PARTITION BY year, round_number, driver, stint) END AS kept
    FROM int_laps_enriched
    WHERE lap_time_sec IS NOT NULL AND tyre_compound IS NOT NULL AND NOT (is_pit_lap OR is_outlap)
)
GROUP BY 1, 2, 3, 4, 5, 6, 7
