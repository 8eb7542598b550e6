-- Positions, laps, stops and compounds per driver and race.
-- uses: int_laps_enriched
WITH placed AS (
    SELECT *,
        first_value(known_position) OVER (entry ORDER BY lap_number NULLS LAST, position DESC NULLS LAST) AS opening,
        first_value(known_position) OVER (entry ORDER BY lap_number DESC NULLS LAST, position DESC NULLS LAST)
            AS closing
    FROM (
        SELECT *, CASE WHEN driver IS NOT NULL AND lap_number IS NOT NULL THEN position END AS known_position
        FROM int_laps_enriched
    )
    WINDOW entry AS (PARTITION BY year, round_number, driver)
)
SELECT
    year, round_number, event_name, driver, team,
    opening AS start_position, closing AS finish_position, opening - closing AS positions_gained,
    count(lap_number) AS total_laps,
    count(*) FILTER (is_green_flag_lap) AS green_flag_laps,
    count(*) FILTER (is_pit_lap) AS pit_stop_count,
    min(lap_time_sec) FILTER (is_accurate) AS fastest_lap_sec,
    avg(lap_time_sec) FILTER (is_accurate AND is_green_flag_lap AND NOT (is_pit_lap OR is_outlap))
        AS avg_green_flag_lap_sec,
    max(stint) AS total_stints,
    list_sort(list_distinct(list(tyre_compound))) AS compounds_used,
    max(loaded_at) AS loaded_at
FROM placed
GROUP BY ALL
