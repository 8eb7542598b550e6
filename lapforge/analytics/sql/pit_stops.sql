-- The completed pit stops.
-- uses: lap_steps
SELECT year, round_number, driver, earlier.lap_number, earlier.team,
    (row_number() OVER (PARTITION BY year, round_number, driver ORDER BY earlier.lap_number))::INTEGER AS stop_number,
    (round(later.pit_out_time_sec * 1000) - round(earlier.pit_in_time_sec * 1000))::BIGINT AS pit_lane_ms,
    earlier.tyre_compound AS compound_before, later.tyre_compound AS compound_after,
    later.position - earlier.position AS places_lost,
    regexp_matches(earlier.track_status || later.track_status, '[2-7]') IS FALSE AS under_green
FROM lap_steps
WHERE pit_lane_ms > 0
