-- Pace per driver and race on clean laps.
-- uses: int_laps_enriched
SELECT
    year, round_number, event_name, driver, team,
    count(lap_number) AS total_green_flag_laps,
    min(lap_time_sec) AS fastest_lap_sec,
    avg(lap_time_sec) AS avg_lap_time_sec,
    median(lap_time_sec) AS median_lap_time_sec,
    stddev_samp(lap_time_sec) AS lap_time_stddev,
    avg(COLUMNS('^(sector_\d)_time_sec$')) AS "avg_\1_sec",
    min(COLUMNS('^(sector_\d)_time_sec$')) AS "best_\1_sec",
    avg(COLUMNS('^(speed_trap_..)$')) AS "avg_\1",
    avg(gap_to_fastest_lap_sec) AS avg_gap_to_fastest_lap_sec,
    max(loaded_at) AS loaded_at
FROM int_laps_enriched
WHERE lap_time_sec IS NOT NULL AND is_accurate AND is_green_flag_lap AND NOT (is_pit_lap OR is_outlap)
GROUP BY ALL
