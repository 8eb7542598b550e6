-- New, corrected and unchanged laps per load: a load changes a lap exactly when it starts a version of it.
-- uses: staged_deliveries, lap_revision_history
WITH loaded AS (
    SELECT year, round_number, driver, lap_number, loaded_at, loaded_at AS valid_from, count(*) AS copies
    FROM staged_deliveries
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL
    GROUP BY ALL
)
SELECT loaded_at, count(DISTINCT (year, round_number)) AS races,
    count(*) FILTER (version_number = 1) AS new_laps,
    count(*) FILTER (version_number > 1) AS corrected_laps,
    count(*) FILTER (version_number IS NULL) AS unchanged_laps,
    sum(copies - 1)::BIGINT AS surplus_rows
FROM loaded LEFT JOIN lap_revision_history USING (year, round_number, driver, lap_number, valid_from)
GROUP BY loaded_at
