-- Each two laps of a driver that are numbered exactly one apart.
-- uses: latest_laps
SELECT year, round_number, driver, earlier, later
FROM latest_laps AS earlier JOIN latest_laps AS later USING (year, round_number, driver)
WHERE later.lap_number = earlier.lap_number + 1
