-- Time lost by tyre age, per venue and compound.
-- uses: clean_laps, race_venues
SELECT venue, tyre_compound, tyre_life_laps, count(*) AS clean_laps,
    avg(loss) AS mean_loss_sec, median(loss) AS median_loss_sec
FROM (
    SELECT *, lap_time_sec - arg_min(lap_time_sec, lap_number)
        OVER (PARTITION BY year, round_number, driver, stint, tyre_compound) AS loss
    FROM clean_laps JOIN race_venues USING (year, round_number)
    WHERE stint IS NOT NULL AND tyre_compound IS NOT NULL AND tyre_life_laps IS NOT NULL
)
GROUP BY ALL
