-- The current laps over both deliveries, with what the second did to each.
-- uses: latest_laps, staged_deliveries
SELECT merged.*, CASE
    WHEN stored.driver IS NULL THEN 'inserted'
    WHEN stored IS DISTINCT FROM merged THEN 'updated'
    ELSE 'kept'
END AS action
FROM (<<latest_laps with stg_laps = staged_deliveries>>) AS merged
LEFT JOIN latest_laps AS stored USING (year, round_number, driver, lap_number)
