-- Spells of continuous running per driver and session.
WITH starts AS (
    SELECT *, make_timestamp(epoch_us(lapstartdate)) AS began,
        epoch_us(lapstartdate) - lag(epoch_us(lapstartdate))
            OVER (PARTITION BY year, round_number, session_type, driver ORDER BY lapstartdate) AS pause
    FROM feed_laps WHERE driver IS NOT NULL AND lapstartdate IS NOT NULL
)
SELECT year, round_number, session_type, driver, min(began) AS first_lap_start, max(began) AS last_lap_start,
    count(*) AS laps, min(laptime) / 1e6 AS fastest_lap_sec
FROM (
    SELECT *, count(*) FILTER (pause > 300e6)
        OVER (PARTITION BY year, round_number, session_type, driver ORDER BY began) AS spell
    FROM starts
)
GROUP BY year, round_number, session_type, driver, spell
