-- The laps whose times don't add up.
-- uses: latest_laps
SELECT year, round_number, driver, lap_number, rule_name, error_ms::BIGINT AS error_ms, is_accurate
FROM (
    SELECT *,
        round(sector_1_time_sec * 1000) + round(sector_2_time_sec * 1000) + round(sector_3_time_sec * 1000)
            - round(lap_time_sec * 1000) AS sector_sum,
        round(session_time_sec * 1000) - round(lap_start_time_sec * 1000) - round(lap_time_sec * 1000) AS session_clock
    FROM latest_laps
) UNPIVOT (error_ms FOR rule_name IN (sector_sum, session_clock))
WHERE NOT isnan(error_ms) AND abs(error_ms) > 3
