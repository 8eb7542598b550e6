-- Runs of at least three laps within a second of the same car.
-- uses: lap_intervals
WITH close AS (
    SELECT *, (lag(lap_number) OVER entry = lap_number - 1 AND lag(driver_ahead) OVER entry = driver_ahead) AS goes_on
    FROM lap_intervals WHERE interval_ms <= 1000
    WINDOW entry AS (PARTITION BY year, round_number, driver ORDER BY lap_number)
),
battle AS (
    SELECT year, round_number, driver, first_lap, max(lap_number) AS last_lap, driver_ahead AS rival,
        min(interval_ms) AS closest_ms, avg(interval_ms) AS mean_interval_ms
    FROM (
        SELECT *, max(lap_number) FILTER (goes_on IS NOT TRUE)
            OVER (PARTITION BY year, round_number, driver ORDER BY lap_number) AS first_lap
        FROM close
    )
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT battle.*, own.running_order < other.running_order AS passed
FROM battle
LEFT JOIN lap_intervals AS own ON own.year = battle.year AND own.round_number = battle.round_number
    AND own.driver = battle.driver AND own.lap_number = battle.last_lap + 1
LEFT JOIN lap_intervals AS other ON other.year = battle.year AND other.round_number = battle.round_number
    AND other.driver = battle.rival AND other.lap_number = battle.last_lap + 1
