-- One current row per lap.
-- uses: ranked_laps
SELECT * EXCLUDE (precedence)
FROM ranked_laps
QUALIFY precedence = min(precedence) OVER (PARTITION BY year, round_number, driver, lap_number)
