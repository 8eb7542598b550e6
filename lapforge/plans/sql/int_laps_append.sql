-- The enriched laps after a second run.
-- uses: int_laps_enriched, staged_twice
SELECT *, 1 AS run_number FROM int_laps_enriched
UNION ALL
SELECT *, 2 FROM (<<int_laps_enriched with stg_laps = staged_twice>>) AS fresh
WHERE NOT EXISTS (
    SELECT 1 FROM int_laps_enriched AS stored
    WHERE stored.year = fresh.year AND stored.round_number = fresh.round_number
        AND (stored.driver != fresh.driver) IS NOT TRUE
        AND (stored.lap_number != fresh.lap_number) IS NOT TRUE
)
