-- The feed's race rows that have a driver and a lap number.
SELECT *, try_cast(trunc(lapnumber) AS INTEGER) AS lap_number
FROM feed_laps
WHERE session_type = 'R' AND driver IS NOT NULL AND lap_number IS NOT NULL
