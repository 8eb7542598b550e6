-- Least-squares cost of tyre age and gain per race lap, by venue and dry compound.
-- uses: clean_laps, race_venues
WITH counted AS (
    SELECT venue, tyre_compound, tyre_life_laps AS age, lap_number AS lap,
        lap_time_sec - avg(lap_time_sec) OVER (PARTITION BY year, round_number, driver) AS target
    FROM clean_laps JOIN race_venues USING (year, round_number)
    WHERE tyre_life_laps IS NOT NULL AND tyre_compound IN ('SOFT', 'MEDIUM', 'HARD')
),
fits AS (
    SELECT venue, tyre_compound, 1 - corr(age, lap) ** 2 AS independence,
        (regr_slope(target, age) - regr_slope(lap, age) * regr_slope(target, lap)) / independence AS sec_per_tyre_lap,
        (regr_slope(target, lap) - regr_slope(age, lap) * regr_slope(target, age)) / independence AS sec_per_race_lap,
        avg(target) - sec_per_tyre_lap * avg(age) - sec_per_race_lap * avg(lap) AS intercept_sec
    FROM counted GROUP BY venue, tyre_compound
    HAVING count(*) >= 30 AND min(age) < max(age) AND min(lap) < max(lap) AND corr(age, lap) ** 2 < 0.99
)
SELECT venue, tyre_compound, count(*) AS clean_laps, intercept_sec, sec_per_tyre_lap, sec_per_race_lap,
    sqrt(avg((target - intercept_sec - sec_per_tyre_lap * age - sec_per_race_lap * lap) ** 2)) AS rmse_sec
FROM counted LEFT JOIN fits USING (venue, tyre_compound)
GROUP BY ALL
