-- The outcome of loading rounds 12 to 14 of 2025.
-- uses: new_round_rows
WITH requested AS (
    SELECT 2025 AS year, range AS round_number,
        (SELECT count(*) FROM raw_laps AS r WHERE r.year = '2025' AND r.round_number = range::VARCHAR) AS earlier,
        (SELECT count(*) FROM new_round_rows AS r WHERE r.year = '2025' AND r.round_number = range::VARCHAR) AS added
    FROM range(12, 15)
)
SELECT year, round_number, event_name,
    CASE WHEN earlier > 0 THEN 'skipped' WHEN added > 0 THEN 'loaded' ELSE 'unavailable' END AS status,
    added AS rows_added, earlier + added AS rows_stored
FROM requested LEFT JOIN race_calendar USING (year, round_number)
