-- The current laps that show a car's real pace.
-- uses: latest_laps
SELECT * FROM latest_laps
WHERE lap_time_sec IS NOT NULL AND is_accurate AND pit_in_time_sec IS NULL AND pit_out_time_sec IS NULL
    AND NOT regexp_matches(track_status, '[2-7]')
