-- The laps on which warehouse and feed disagree.
-- uses: latest_laps, offered_laps
SELECT year, round_number::INTEGER AS round_number, driver, lap_number,
    CASE
        WHEN loaded_at IS NULL THEN 'only_feed'
        WHEN offers IS NULL THEN 'only_stored'
        WHEN round(lap_time_sec * 1e6) IS DISTINCT FROM micros THEN 'time_differs'
    END AS finding,
    lap_time_sec AS stored_lap_sec, micros / 1e6 AS feed_lap_sec
FROM latest_laps
FULL JOIN (
    SELECT year, round_number, driver, lap_number, min(laptime) AS micros, count(*) AS offers
    FROM offered_laps GROUP BY ALL
) USING (year, round_number, driver, lap_number)
WINDOW race AS (PARTITION BY year, round_number)
QUALIFY finding IS NOT NULL AND count(loaded_at) OVER race > 0 AND count(offers) OVER race > 0
