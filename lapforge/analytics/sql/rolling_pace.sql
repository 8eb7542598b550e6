-- Each clean lap with moving average, best so far and gap to the field.
-- uses: clean_laps
SELECT year, round_number, driver, lap_number, lap_time_sec,
    count(*) OVER recent AS window_laps, avg(lap_time_sec) OVER recent AS rolling_mean_sec,
    min(lap_time_sec) OVER (PARTITION BY year, round_number, driver ORDER BY lap_number) AS best_so_far_sec,
    lap_time_sec - median(lap_time_sec) OVER (PARTITION BY year, round_number, lap_number) AS gap_to_field_sec
FROM clean_laps
WINDOW recent AS (PARTITION BY year, round_number, driver ORDER BY lap_number RANGE 4 PRECEDING)
