-- Points per race, their running total and the season's rank.
-- uses: race_classification
WITH results AS (
    SELECT year, round_number, driver, event_date, last_position AS finish_position,
        if(last_position BETWEEN 1 AND 10, [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][last_position], 0) AS points
    FROM race_classification LEFT JOIN race_calendar USING (year, round_number)
),
totals AS (
    SELECT year, driver, sum(points)::BIGINT AS season_points,
        (rank() OVER (PARTITION BY year ORDER BY sum(points) DESC))::INTEGER AS season_rank
    FROM results GROUP BY year, driver
)
SELECT results.*,
    (sum(points) OVER (PARTITION BY year, driver ORDER BY event_date NULLS LAST, round_number))::BIGINT
        AS points_so_far,
    season_points, season_rank
FROM results JOIN totals USING (year, driver)
