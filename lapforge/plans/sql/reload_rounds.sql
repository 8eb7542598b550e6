-- A fresh build from the raw table in which the feed has replaced the races that it offers enough laps of.
-- uses: offered_laps, latest_laps
WITH candidates AS (
    SELECT year, round_number, event_name, if(10 * offered < 9 * stored, 'refused', 'reloaded') AS status
    FROM race_calendar
    JOIN (SELECT year, round_number, count(*) AS stored FROM latest_laps GROUP BY ALL) USING (year, round_number)
    JOIN (
        SELECT year, round_number, count(DISTINCT (driver, lap_number)) AS offered FROM offered_laps GROUP BY ALL
    ) USING (year, round_number)
),
reloaded AS (SELECT * FROM candidates WHERE status = 'reloaded'),
new_raw AS (
    SELECT * FROM raw_laps AS old ANTI JOIN reloaded
        ON trim(old.year) = reloaded.year::VARCHAR AND trim(old.round_number) = reloaded.round_number::VARCHAR
    UNION ALL BY NAME
    SELECT *, '9999-01-01' AS loaded_at FROM (<<new_round_rows with unloaded_rounds = reloaded>>)
)
SELECT model, built.year, built.round_number, coalesce(status, 'untouched') AS status, row_count, drivers, fastest_lap_sec
FROM (<<build_all_layers with raw_laps = new_raw>>) AS built
LEFT JOIN candidates USING (year, round_number)
