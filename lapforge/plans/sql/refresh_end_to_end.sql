-- The race summary after loading the feed's new rounds into a built warehouse.
-- uses: new_round_rows
WITH loaded AS (SELECT *, '9999-01-01' AS loaded_at FROM new_round_rows)
SELECT * EXCLUDE (loaded_at, run_number), run_number = 2 AS is_new
FROM (<<mart_race_summary_append with raw_laps_next = loaded>>)
