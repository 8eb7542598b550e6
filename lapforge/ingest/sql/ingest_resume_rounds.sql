-- What completing each half-loaded round adds.
-- uses: offered_laps, latest_laps
SELECT year, round_number, laps_before,
    laps_before + count(DISTINCT (driver, lap_number)) FILTER (stored.loaded_at IS NULL) AS laps_after,
    count(*) FILTER (stored.loaded_at IS NULL) AS rows_added,
    count(DISTINCT driver) FILTER (stored.loaded_at IS NULL) AS drivers_completed
FROM offered_laps
JOIN race_calendar USING (year, round_number)
JOIN (SELECT year, round_number, count(*) AS laps_before FROM latest_laps GROUP BY ALL) USING (year, round_number)
LEFT JOIN latest_laps AS stored USING (year, round_number, driver, lap_number)
GROUP BY year, round_number, laps_before
