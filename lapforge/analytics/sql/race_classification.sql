-- The final order of each race.
-- uses: latest_laps
SELECT year, round_number, driver, team, (row_number() OVER field)::INTEGER AS place, lap_number AS laps_completed,
    first_value(lap_number) OVER field - lap_number AS laps_behind,
    CASE WHEN laps_behind = 0 THEN clock - first_value(clock) OVER field END AS gap_to_winner_ms,
    position AS last_position
FROM (
    SELECT DISTINCT ON (year, round_number, driver) *, try_cast(round(session_time_sec * 1000) AS BIGINT) AS clock
    FROM latest_laps ORDER BY lap_number DESC
)
WINDOW field AS (PARTITION BY year, round_number ORDER BY lap_number DESC, clock NULLS LAST, driver)
