-- Laps begun directly behind a rival and ended ahead of them, both cars racing.
-- uses: latest_laps, lap_intervals
WITH racing AS (
    SELECT * FROM latest_laps JOIN lap_intervals USING (year, round_number, driver, lap_number)
    WHERE NOT regexp_matches(track_status, '[2-7]') AND pit_in_time_sec IS NULL AND pit_out_time_sec IS NULL
)
SELECT own.year, own.round_number, own.driver, own.lap_number, other.driver AS rival,
    earlier.interval_ms AS gap_before_ms, other.gap_to_leader_ms - own.gap_to_leader_ms AS lead_after_ms,
    own.tyre_compound, other.tyre_compound AS rival_compound,
    other.tyre_life_laps::BIGINT - own.tyre_life_laps AS fresher_by_laps
FROM racing AS own
JOIN racing AS other USING (year, round_number, lap_number)
JOIN lap_intervals AS earlier ON earlier.year = own.year AND earlier.round_number = own.round_number
    AND earlier.lap_number + 1 = own.lap_number AND earlier.driver = own.driver AND earlier.driver_ahead = other.driver
WHERE own.gap_to_leader_ms < other.gap_to_leader_ms
