-- The ten fastest valid laps per venue and season.
-- uses: latest_laps, race_venues
SELECT venue, year,
    (row_number() OVER (PARTITION BY venue, year ORDER BY lap_time_sec, round_number, driver, lap_number))::INTEGER
        AS place,
    round_number, driver, team, lap_number, lap_time_sec, tyre_compound, tyre_life_laps
FROM latest_laps JOIN race_venues USING (year, round_number)
WHERE lap_time_sec IS NOT NULL AND is_accurate AND is_deleted IS NOT TRUE
QUALIFY place <= 10
