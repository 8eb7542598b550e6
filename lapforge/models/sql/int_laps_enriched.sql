-- Staged laps with flags, number within the stint and gap to the race's fastest lap.
-- uses: stg_laps
SELECT
    year, round_number, event_name, session_type, driver, driver_number, team, lap_number, position, lap_time_sec,
    sector_1_time_sec, sector_2_time_sec, sector_3_time_sec, session_time_sec, lap_start_time_sec, lap_start_date,
    pit_in_time_sec, pit_out_time_sec, tyre_compound, tyre_life_laps, is_fresh_tyre, stint, speed_trap_i1,
    speed_trap_i2, speed_trap_fl, speed_trap_st, track_status, is_personal_best, is_deleted, deleted_reason,
    is_inferred, is_accurate,
    NOT regexp_matches(track_status, '[2-7]') AS is_green_flag_lap,
    pit_in_time_sec IS NOT NULL AS is_pit_lap,
    pit_out_time_sec IS NOT NULL AS is_outlap,
    (row_number() OVER in_stint)::INTEGER AS stint_lap_number,
    lap_time_sec - min(lap_time_sec) OVER in_race AS gap_to_fastest_lap_sec,
    loaded_at
FROM (SELECT *, row_number() OVER () AS precedence FROM (
    SELECT * FROM stg_laps ORDER BY lap_number NULLS FIRST, loaded_at, COLUMNS(*) ASC NULLS FIRST
))
WINDOW in_race AS (PARTITION BY year, round_number),
    in_stint AS (PARTITION BY year, round_number, driver, stint ORDER BY precedence)
