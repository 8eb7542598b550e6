-- Staging after a second run.
-- uses: stg_laps, staged_deliveries
SELECT *, 1 AS run_number FROM stg_laps
UNION ALL
SELECT *, 2 FROM staged_deliveries AS fresh
WHERE NOT EXISTS (
    SELECT 1 FROM stg_laps AS stored
    WHERE stored.year = fresh.year AND stored.round_number = fresh.round_number
        AND (stored.driver != fresh.driver) IS NOT TRUE
        AND (stored.lap_number != fresh.lap_number) IS NOT TRUE
)
