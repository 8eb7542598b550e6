-- The nulls of each checked column per table and race.
-- uses: stg_laps, int_laps_enriched, mart_driver_race_pace, mart_tyre_strategy
UNPIVOT (
    SELECT 'stg_laps' AS model, struct_pack(year, round_number) AS race, count(*) AS race_rows,
        count(*) - count(
            COLUMNS('^(year|round_number|driver|lap_number|track_status|event_name|session_type)$')
        )
    FROM stg_laps GROUP BY 1, 2
    UNION ALL BY NAME
    SELECT 'int_laps_enriched' AS model, struct_pack(year, round_number) AS race, count(*) AS race_rows,
        count(*) - count(
            COLUMNS('^(year|round_number|driver|lap_number|is_green_flag_lap|is_pit_lap|is_outlap|stint_lap_number)$')
        )
    FROM int_laps_enriched GROUP BY 1, 2
    UNION ALL BY NAME
    SELECT 'mart_driver_race_pace' AS model, struct_pack(year, round_number) AS race, count(*) AS race_rows,
        count(*) - count(
            COLUMNS('^(year|round_number|driver|team|total_green_flag_laps|event_name)$')
        )
    FROM mart_driver_race_pace GROUP BY 1, 2
    UNION ALL BY NAME
    SELECT 'mart_tyre_strategy' AS model, struct_pack(year, round_number) AS race, count(*) AS race_rows,
        count(*) - count(
            COLUMNS('^(year|round_number|driver|stint|team|tyre_compound|stint_.*|event_name)$')
        )
    FROM mart_tyre_strategy GROUP BY 1, 2
) ON COLUMNS(* EXCLUDE (model, race, race_rows)) INTO NAME column_name VALUE null_rows
