-- The runs of missing lap numbers.
-- uses: latest_laps
SELECT year, round_number, driver, lap_number + 1 AS first_missing_lap,
    lead(lap_number) OVER (PARTITION BY year, round_number, driver ORDER BY lap_number) - 1 AS last_missing_lap,
    last_missing_lap - lap_number AS missing_laps
FROM (
    SELECT year, round_number, driver, lap_number FROM latest_laps WHERE lap_number > 0
    UNION
    SELECT year, round_number, driver, 0 FROM latest_laps
)
QUALIFY missing_laps > 0
