-- One record per driver and season from the three marts.
-- uses: mart_driver_race_pace, mart_tyre_strategy, mart_race_summary
SELECT *
FROM (
    SELECT year, driver, count(DISTINCT round_number) AS races,
        count(DISTINCT round_number) FILTER (finish_position = 1) AS wins,
        count(DISTINCT round_number) FILTER (finish_position IN (1, 2, 3)) AS podiums,
        min(finish_position) AS best_finish,
        sum(total_laps)::BIGINT AS total_laps, sum(pit_stop_count)::BIGINT AS pit_stops
    FROM mart_race_summary WHERE driver IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT year, driver,
        sum(avg_gap_to_fastest_lap_sec * total_green_flag_laps) / nullif(sum(total_green_flag_laps), 0) AS mean_gap_sec,
        avg(lap_time_stddev) AS mean_stddev_sec
    FROM mart_driver_race_pace GROUP BY ALL
) USING (year, driver)
LEFT JOIN (
    SELECT year, driver, avg(deg_first_to_last_sec) AS mean_degradation_sec FROM mart_tyre_strategy GROUP BY ALL
) USING (year, driver)
