-- Kaplan-Meier survival of tyre sets per compound.
-- uses: latest_laps
WITH stints AS (
    SELECT arg_min(tyre_compound, lap_number) AS tyre_compound, max(tyre_life_laps) AS end_age,
        lead(stint) OVER (PARTITION BY year, round_number, driver ORDER BY stint) AS next_stint
    FROM latest_laps WHERE stint IS NOT NULL GROUP BY year, round_number, driver, stint
),
ages AS (
    SELECT tyre_compound, end_age,
        (SELECT count(*) FROM stints AS s WHERE s.tyre_compound = own.tyre_compound AND s.end_age >= own.end_age)
            AS at_risk,
        count(next_stint) AS changed, count(*) - count(next_stint) AS censored
    FROM stints AS own WHERE tyre_compound IS NOT NULL AND end_age IS NOT NULL GROUP BY tyre_compound, end_age
)
SELECT *, product(1 - changed / at_risk) OVER (PARTITION BY tyre_compound ORDER BY end_age) AS survival FROM ages
