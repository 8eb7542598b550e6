-- The current laps over both deliveries.
-- uses: staged_deliveries
SELECT * FROM (<<latest_laps with stg_laps = staged_deliveries>>)
