-- Each driver's best qualifying lap, its rank and its gap to pole.
WITH bests AS (
    SELECT DISTINCT ON (year, round_number, driver) *
    FROM feed_laps
    WHERE session_type = 'Q' AND driver IS NOT NULL AND laptime IS NOT NULL AND deleted IS NOT TRUE
    ORDER BY laptime, team NULLS FIRST, compound NULLS FIRST
)
SELECT year, round_number, driver, team, (rank() OVER (race ORDER BY laptime))::INTEGER AS grid_place, compound,
    laptime / 1e6 AS best_lap_sec, (laptime - min(laptime) OVER race) / 1e6 AS gap_to_pole_sec
FROM bests
WINDOW race AS (PARTITION BY year, round_number)
