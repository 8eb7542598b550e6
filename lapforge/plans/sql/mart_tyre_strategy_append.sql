-- The tyre mart after a second run.
-- uses: mart_tyre_strategy, int_laps_append
SELECT *, 1 AS run_number FROM mart_tyre_strategy
UNION ALL
SELECT *, 2 FROM (<<mart_tyre_strategy with int_laps_enriched = int_laps_append>>) AS fresh
WHERE NOT EXISTS (
    SELECT 1 FROM mart_tyre_strategy AS stored
    WHERE stored.year = fresh.year AND stored.round_number = fresh.round_number
        AND (stored.driver != fresh.driver) IS NOT TRUE
        AND (stored.stint != fresh.stint) IS NOT TRUE
)
