-- Stops made up to five laps before that of the car ahead.
-- uses: pit_stops, lap_intervals
WITH duel AS (
    SELECT year, round_number, driver, own.lap_number, driver_ahead AS rival,
        (
            SELECT min(other.lap_number) FROM pit_stops AS other
            WHERE other.year = own.year AND other.round_number = own.round_number AND other.driver = driver_ahead
                AND other.lap_number >= own.lap_number
        ) AS rival_lap_number,
        interval_ms AS gap_before_ms
    FROM pit_stops AS own JOIN lap_intervals USING (year, round_number, driver)
    WHERE lap_intervals.lap_number = own.lap_number - 1
)
SELECT duel.*, own.gap_to_leader_ms - other.gap_to_leader_ms AS gap_after_ms, gap_after_ms < 0 AS got_ahead
FROM duel
JOIN lap_intervals AS own ON own.year = duel.year AND own.round_number = duel.round_number
    AND own.driver = duel.driver AND own.lap_number = duel.rival_lap_number + 1
JOIN lap_intervals AS other ON other.year = duel.year AND other.round_number = duel.round_number
    AND other.driver = duel.rival AND other.lap_number = duel.rival_lap_number + 1
WHERE rival_lap_number - duel.lap_number BETWEEN 1 AND 5
