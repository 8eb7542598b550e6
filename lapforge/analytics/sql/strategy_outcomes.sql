-- Results of each sequence of compounds per venue.
-- uses: latest_laps, race_venues
WITH stints AS (
    SELECT year, round_number, driver, stint, coalesce(arg_min(tyre_compound, lap_number), '?') AS compound
    FROM latest_laps WHERE stint IS NOT NULL GROUP BY ALL
),
strategies AS (
    SELECT year, round_number, driver, string_agg(compound, '>' ORDER BY stint) AS strategy FROM stints GROUP BY ALL
),
results AS (
    SELECT year, round_number, driver,
        arg_min_null(position, lap_number) AS opening, arg_max_null(position, lap_number) AS finish
    FROM latest_laps GROUP BY ALL
)
SELECT venue, strategy, count(*) AS entries, count(*) FILTER (finish = 1) AS wins,
    avg(finish) AS mean_finish_position, avg(opening - finish) AS mean_positions_gained
FROM strategies JOIN results USING (year, round_number, driver) JOIN race_venues USING (year, round_number)
GROUP BY ALL
