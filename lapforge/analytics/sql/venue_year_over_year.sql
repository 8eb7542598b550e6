-- Dry pace per venue against the season before.
-- uses: clean_laps, race_venues
WITH seasons AS (
    SELECT venue, year, count(DISTINCT round_number) AS races, count(*) AS clean_laps,
        min(lap_time_sec) AS fastest_lap_sec, median(lap_time_sec) AS median_lap_sec
    FROM clean_laps JOIN race_venues USING (year, round_number)
    WHERE tyre_compound IN ('SOFT', 'MEDIUM', 'HARD') GROUP BY ALL
)
SELECT *, median_lap_sec - previous_median_sec AS change_sec
FROM seasons
LEFT JOIN (SELECT venue, year + 1 AS year, median_lap_sec AS previous_median_sec FROM seasons) USING (venue, year)
