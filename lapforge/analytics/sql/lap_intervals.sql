-- Running order and gaps at the end of every lap.
-- uses: latest_laps
SELECT year, round_number, driver, lap_number, (row_number() OVER field)::INTEGER AS running_order,
    lag(driver) OVER field AS driver_ahead, clock - lag(clock) OVER field AS interval_ms,
    clock - first_value(clock) OVER field AS gap_to_leader_ms
FROM (SELECT *, round(session_time_sec * 1000)::BIGINT AS clock FROM latest_laps WHERE NOT isnan(session_time_sec))
WINDOW field AS (PARTITION BY year, round_number, lap_number ORDER BY clock, driver)
