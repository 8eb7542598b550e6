-- Each driver's latest lap and best time per session.
SELECT year, round_number, session_type, driver, last_lap,
    max(position) FILTER (lapnumber = last_lap AND NOT isnan(position)) AS position,
    max(compound) FILTER (lapnumber = last_lap) AS compound,
    min(laptime) FILTER (lapnumber = last_lap) / 1e6 AS last_lap_sec,
    min(laptime) FILTER (deleted IS NOT TRUE) / 1e6 AS best_lap_sec
FROM (
    SELECT *, max(lapnumber) OVER (PARTITION BY year, round_number, session_type, driver) AS last_lap
    FROM feed_laps WHERE driver IS NOT NULL AND NOT isnan(lapnumber)
)
GROUP BY ALL
