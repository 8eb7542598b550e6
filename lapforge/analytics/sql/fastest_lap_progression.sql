-- The laps that beat all earlier ones of their race.
-- uses: latest_laps
SELECT year, round_number, (row_number() OVER falling)::INTEGER AS record_number, driver, lap_number,
    session_time_sec, lap_time_sec, lag(lap_time_sec) OVER falling - lap_time_sec AS improvement_sec
FROM (
    SELECT * FROM latest_laps
    WHERE lap_time_sec IS NOT NULL AND is_accurate AND is_deleted IS NOT TRUE AND NOT isnan(session_time_sec)
    QUALIFY (lap_time_sec >= min(lap_time_sec) OVER (
        PARTITION BY year, round_number ORDER BY session_time_sec, lap_time_sec, driver, lap_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
WINDOW falling AS (PARTITION BY year, round_number ORDER BY lap_time_sec DESC)
