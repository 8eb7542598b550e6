-- Laps led and places won and lost per driver and race.
-- uses: latest_laps, lap_steps
SELECT year, round_number, driver, count(*) FILTER (position = 1) AS laps_led,
    min(position) AS best_position, max(position) AS worst_position,
    coalesce(sum(gain) FILTER (on_track AND gain > 0), 0)::BIGINT AS gained_on_track,
    coalesce(sum(-gain) FILTER (on_track AND gain < 0), 0)::BIGINT AS lost_on_track,
    coalesce(sum(gain) FILTER (NOT on_track), 0)::BIGINT AS net_in_pits
FROM latest_laps LEFT JOIN (
    SELECT year, round_number, driver, later.lap_number, earlier.position - later.position AS gain,
        later.pit_in_time_sec IS NULL AND later.pit_out_time_sec IS NULL AS on_track
    FROM lap_steps
) USING (year, round_number, driver, lap_number)
GROUP BY ALL
