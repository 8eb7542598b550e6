-- Degradation and trend per stint, on clean laps.
-- uses: clean_laps
SELECT year, round_number, driver, stint, arg_min(tyre_compound, lap_number) AS tyre_compound, count(*) AS clean_laps,
    CASE WHEN count(*) >= 6 THEN list_avg(list(lap_time_sec ORDER BY lap_number)[:3]) END AS first_3_sec,
    CASE WHEN count(*) >= 6 THEN list_avg(list(lap_time_sec ORDER BY lap_number)[-3:]) END AS last_3_sec,
    last_3_sec - first_3_sec AS degradation_sec,
    CASE WHEN count(*) > 1 THEN regr_slope(lap_time_sec, lap_number) END AS slope_sec_per_lap,
    stddev_samp(lap_time_sec) AS lap_time_stddev
FROM clean_laps
WHERE stint IS NOT NULL
GROUP BY year, round_number, driver, stint
