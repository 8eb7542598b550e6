-- Counts per driver, team and season, and in total.
-- uses: latest_laps
SELECT ['driver', 'team', 'year', 'all'][1 + grouping(year) + grouping(team) + grouping(driver)] AS level,
    year, team, driver, count(*) AS laps,
    count(DISTINCT (year, round_number)) AS races, count(DISTINCT driver) AS drivers,
    count(*) FILTER (NOT regexp_matches(track_status, '[2-7]')) AS green_laps, count(pit_in_time_sec) AS pit_entries,
    count(*) FILTER (is_deleted) AS deleted_laps, count(*) FILTER (position = 1) AS laps_led
FROM latest_laps
GROUP BY ROLLUP (year, team, driver)
HAVING count(*) > 0
