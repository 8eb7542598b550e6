-- The runs of lap numbers under caution.
-- uses: latest_laps
WITH cautioned AS (
    SELECT * FROM latest_laps
    QUALIFY bool_or(regexp_matches(track_status, '[2-7]')) OVER (PARTITION BY year, round_number, lap_number)
)
SELECT year, round_number, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
    CASE
        WHEN bool_or(regexp_matches(track_status, '5')) THEN 'red'
        WHEN bool_or(regexp_matches(track_status, '[34]')) THEN 'safety_car'
        WHEN bool_or(regexp_matches(track_status, '[67]')) THEN 'virtual_safety_car'
        ELSE 'yellow'
    END AS kind,
    count(DISTINCT driver) FILTER (regexp_matches(track_status, '[2-7]')) AS drivers_affected,
    count(pit_in_time_sec) AS pit_entries
FROM (
    SELECT *, lap_number - dense_rank() OVER (PARTITION BY year, round_number ORDER BY lap_number) AS run FROM cautioned
)
GROUP BY year, round_number, run
