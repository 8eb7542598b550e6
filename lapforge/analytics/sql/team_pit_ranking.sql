-- Teams ranked per season by pit lane time over the race's median.
-- uses: pit_stops
SELECT year, team, count(*) AS stops, count(DISTINCT round_number) AS races,
    median(excess) AS median_excess_ms, max(excess) AS worst_excess_ms,
    (rank() OVER (PARTITION BY year ORDER BY median(excess)))::INTEGER AS team_rank
FROM (
    SELECT *, pit_lane_ms - median(pit_lane_ms) OVER (PARTITION BY year, round_number) AS excess
    FROM pit_stops WHERE under_green
)
WHERE team NOT IN ('', 'nan', 'None')
GROUP BY year, team
