-- Teammates compared lap for lap per season.
-- uses: clean_laps
SELECT year, team, driver_a, driver_b, count(DISTINCT round_number) AS races, count(*) AS laps_compared,
    count(*) FILTER (gap < 0) AS laps_a_faster, count(*) FILTER (gap > 0) AS laps_b_faster, median(gap) AS median_gap_ms
FROM (
    SELECT year, round_number, team, a.driver AS driver_a, b.driver AS driver_b,
        round(a.lap_time_sec * 1000) - round(b.lap_time_sec * 1000) AS gap
    FROM clean_laps AS a JOIN clean_laps AS b USING (year, round_number, team, lap_number)
    WHERE a.driver < b.driver AND team NOT IN ('', 'nan', 'None')
)
GROUP BY ALL
