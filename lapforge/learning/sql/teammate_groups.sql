-- The drivers linked by chains of teammates.
-- uses: latest_laps
WITH RECURSIVE seats AS (
    SELECT DISTINCT year, round_number, team, driver FROM latest_laps WHERE team NOT IN ('', 'nan', 'None')
),
mates AS (
    SELECT DISTINCT a.driver, b.driver AS mate
    FROM seats AS a JOIN seats AS b USING (year, round_number, team) WHERE a.driver != b.driver
),
reached AS (
    SELECT DISTINCT driver, driver AS other FROM latest_laps
    UNION
    SELECT reached.driver, mate FROM reached JOIN mates ON mates.driver = reached.other
)
SELECT driver, min(other) AS group_driver, count(*) AS group_size,
    (SELECT count(*) FROM mates WHERE mates.driver = reached.driver) AS teammates
FROM reached GROUP BY driver
