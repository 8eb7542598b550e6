-- Clean pace in traffic against that in free air.
-- uses: clean_laps, lap_intervals
SELECT year, round_number, driver,
    count(*) FILTER (traffic) AS traffic_laps, count(*) FILTER (NOT traffic) AS free_laps,
    avg(lap_time_sec) FILTER (traffic) AS traffic_lap_sec, avg(lap_time_sec) FILTER (NOT traffic) AS free_lap_sec,
    traffic_lap_sec - free_lap_sec AS traffic_cost_sec
FROM clean_laps JOIN (
    SELECT year, round_number, driver, lap_number + 1 AS lap_number, coalesce(interval_ms <= 1000, false) AS traffic
    FROM lap_intervals
) USING (year, round_number, driver, lap_number)
GROUP BY year, round_number, driver
