-- Teams ranked by top speed per race and trap.
-- uses: latest_laps
SELECT year, round_number, right(place, 2) AS trap, team, count(*) AS readings,
    max(speed) AS top_speed, avg(speed) AS mean_speed,
    first_value(max(speed)) OVER fastest_first - max(speed) AS deficit,
    (rank() OVER fastest_first)::INTEGER AS speed_rank
FROM latest_laps UNPIVOT (speed FOR place IN (COLUMNS('^speed_trap_')))
WHERE team NOT IN ('', 'nan', 'None')
GROUP BY year, round_number, place, team
WINDOW fastest_first AS (PARTITION BY year, round_number, place ORDER BY max(speed) DESC)
