-- Clean laps beyond five median absolute deviations of their stint.
-- uses: clean_laps
WITH centred AS (
    SELECT year, round_number, driver, lap_number, stint, round(lap_time_sec * 1000)::BIGINT AS lap_time_ms,
        median(round(lap_time_sec * 1000)) OVER same_stint AS median_ms
    FROM clean_laps WHERE stint IS NOT NULL
    WINDOW same_stint AS (PARTITION BY year, round_number, driver, stint)
),
spread AS (
    SELECT year, round_number, driver, stint, median(abs(lap_time_ms - median_ms)) AS mad_ms
    FROM centred GROUP BY ALL HAVING count(*) >= 5 AND mad_ms > 0
)
SELECT *, (lap_time_ms - median_ms) / mad_ms AS score
FROM centred JOIN spread USING (year, round_number, driver, stint)
WHERE abs(score) > 5
