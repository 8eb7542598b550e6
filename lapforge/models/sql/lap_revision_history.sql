-- Every version of each lap's tracked values.
-- uses: staged_deliveries
WITH loads AS (
    SELECT year, round_number, driver, lap_number, loaded_at,
        struct_pack(lap_time_sec, position, tyre_compound, is_deleted, is_accurate) AS tracked
    FROM (<<ranked_laps with stg_laps = staged_deliveries>>)
    QUALIFY precedence = min(precedence) OVER (PARTITION BY year, round_number, driver, lap_number, loaded_at)
),
starts AS (
    SELECT * FROM loads
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY year, round_number, driver, lap_number ORDER BY loaded_at)
)
SELECT year, round_number, driver, lap_number, (row_number() OVER lap)::INTEGER AS version_number, tracked.*,
    loaded_at AS valid_from, lead(loaded_at) OVER lap AS valid_to
FROM starts
WINDOW lap AS (PARTITION BY year, round_number, driver, lap_number ORDER BY loaded_at)
