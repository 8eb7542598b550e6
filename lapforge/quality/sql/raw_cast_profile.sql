-- Per typed raw column, its null, missing, readable and unreadable values.
-- uses: typed_laps
WITH texts AS (
    SELECT column_name, count(*) AS total, count(*) - count(text) AS null_rows,
        count(*) FILTER (lower(trim(text)) IN ('nan', 'nat', 'none', '')) AS missing_rows
    FROM raw_laps UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
),
under_raw_names AS (
    SELECT
        nullif(session_time_sec, 'nan'::DOUBLE) AS time, lap_time_sec AS laptime, pit_out_time_sec AS pitouttime,
        pit_in_time_sec AS pitintime, sector_1_time_sec AS sector1time, sector_2_time_sec AS sector2time,
        sector_3_time_sec AS sector3time, sector_1_session_time_sec AS sector1sessiontime,
        sector_2_session_time_sec AS sector2sessiontime, sector_3_session_time_sec AS sector3sessiontime,
        lap_start_time_sec AS lapstarttime, lap_start_date AS lapstartdate, lap_number AS lapnumber, stint,
        position, speed_trap_i1 AS speedi1, speed_trap_i2 AS speedi2, speed_trap_fl AS speedfl,
        speed_trap_st AS speedst, tyre_life_laps AS tyrelife, is_fresh_tyre AS freshtyre,
        is_personal_best AS ispersonalbest, is_deleted AS deleted, is_inferred AS inferred,
        is_accurate AS isaccurate, year, round_number, loaded_at
    FROM typed_laps
)
SELECT column_name, coalesce(COLUMNS('^(null|missing)_rows$'), 0), readable_rows,
    coalesce(total - null_rows - missing_rows - readable_rows, 0) AS unreadable_rows
FROM texts RIGHT JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM under_raw_names) ON COLUMNS(*) INTO NAME column_name VALUE readable_rows
) USING (column_name)
