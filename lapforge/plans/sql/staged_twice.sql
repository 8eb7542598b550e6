-- The rows of staging after a second run.
-- uses: stg_laps_append
SELECT * EXCLUDE (run_number) FROM stg_laps_append
