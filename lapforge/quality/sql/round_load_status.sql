-- The state of every scheduled or staged round.
-- uses: stg_laps
SELECT year, round_number::BIGINT AS round_number, event_name,
    CASE
        WHEN staged IS NOT NULL THEN if(event_name IS NULL, 'unscheduled', 'loaded')
        ELSE if(offered, 'pending', 'unavailable')
    END AS status,
    coalesce(staged, 0) AS row_count, coalesce(instants, 0) AS loads, first_loaded_at, last_loaded_at,
    (first_loaded_at::DATE - event_date)::INTEGER AS days_to_load
FROM race_calendar
FULL JOIN (
    SELECT year, round_number, count(*) AS staged, count(DISTINCT loaded_at) AS instants,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM stg_laps GROUP BY ALL
) USING (year, round_number)
LEFT JOIN (
    SELECT year, round_number, bool_or(session_type = 'R') AS offered FROM feed_laps GROUP BY ALL
) USING (year, round_number)
