-- The failures of the forty data tests.
-- uses: dq_duplicate_keys, null_counts, dq_rejected_values
WITH declared (model, not_null, accepted_values) AS (
    VALUES
        ('stg_laps', 'year round_number driver lap_number track_status event_name session_type',
            'year session_type tyre_compound'),
        ('int_laps_enriched',
            'year round_number driver lap_number is_green_flag_lap is_pit_lap is_outlap stint_lap_number', NULL),
        ('mart_driver_race_pace', 'year round_number driver team total_green_flag_laps event_name', NULL),
        ('mart_tyre_strategy',
            'year round_number driver stint team tyre_compound '
                || 'stint_start_lap stint_end_lap stint_lap_count event_name',
            'tyre_compound'),
        ('mart_race_summary', NULL, NULL)
),
counts (model, check_name, column_name, failures) AS (
    SELECT model, 'unique', '*', 0 FROM declared
    UNION ALL SELECT model, 'not_null', unnest(split(not_null, ' ')), 0 FROM declared
    UNION ALL SELECT model, 'accepted_values', unnest(split(accepted_values, ' ')), 0 FROM declared
    UNION ALL SELECT model, 'unique', '*', 1 FROM dq_duplicate_keys
    UNION ALL SELECT model, 'not_null', column_name, null_rows FROM null_counts
    UNION ALL SELECT model, 'accepted_values', column_name, 1 FROM dq_rejected_values
)
SELECT model, check_name, column_name, sum(counts.failures)::BIGINT AS failures, sum(counts.failures) = 0 AS passed
FROM counts
GROUP BY ALL
