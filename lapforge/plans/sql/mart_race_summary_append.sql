-- The race summary after a second run.
-- uses: mart_race_summary, int_laps_append
SELECT *, 1 AS run_number FROM mart_race_summary
UNION ALL
SELECT *, 2 FROM (<<mart_race_summary with int_laps_enriched = int_laps_append>>) AS fresh
WHERE NOT EXISTS (
    SELECT 1 FROM mart_race_summary AS stored
    WHERE stored.year = fresh.year AND stored.round_number = fresh.round_number
        AND (stored.driver != fresh.driver) IS NOT TRUE
)
