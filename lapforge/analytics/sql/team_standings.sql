-- The team championship of each season, with all spellings of a team counted together.
-- uses: latest_laps
WITH results AS (
    SELECT year, last(position ORDER BY lap_number) AS finish,
        last(team ORDER BY lap_number) FILTER (team NOT IN ('', 'nan', 'None')) AS team
    FROM latest_laps
    GROUP BY year, round_number, driver
)
SELECT year, canonical_team AS team, count(*) AS entries, count(*) FILTER (finish = 1) AS wins,
    sum(if(finish BETWEEN 1 AND 10, [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][finish], 0))::BIGINT AS points,
    (rank() OVER (PARTITION BY year ORDER BY points DESC))::INTEGER AS team_rank
FROM results JOIN (<<team_spelling_map with stg_laps = latest_laps>>) USING (team)
GROUP BY year, canonical_team
