-- Every raw row with its values typed; unreadable values are null.
WITH guarded AS (
    SELECT
        try_cast(regexp_extract(
            COLUMNS('^(time|laptime|pit.*time|sector.*time|lapstarttime|speed.*|lapnumber|stint|position|tyrelife)$'),
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
        ) AS DOUBLE),
        regexp_extract(
            COLUMNS('^(lapstartdate|loaded_at)$'),
            '^\s*(\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d)(:\d\d(?:\.\d+)?)? ?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*$',
            ['day', 'minute', 'second', 'zone']
        ),
        lower(trim(COLUMNS('^(freshtyre|ispersonalbest|deleted|inferred|isaccurate)$'))),
        try_cast(regexp_extract(COLUMNS('^(year|round_number)$'), '^\s*([+-]?\d+)\s*$', 1) AS INTEGER),
        driver, drivernumber, team, compound, trackstatus, deletedreason, event_name, session_type,
        lower(trim(raw_laps.time)) = 'nan' AS clock_is_nan,
        raw_laps.loaded_at AS load_stamp
    FROM raw_laps
),
typed AS (
    SELECT
        nullif(nullif(COLUMNS('time$|^speed'), 'inf'::DOUBLE), '-inf'::DOUBLE),
        try_cast(trunc(COLUMNS('^(lapnumber|stint|position|tyrelife)$')) AS INTEGER),
        list_transform([COLUMNS('^(lapstartdate|loaded_at)$')], lambda part: timezone('UTC', try_cast(
            part.day || ' ' || coalesce(nullif(part.minute, ''), '00:00') || coalesce(nullif(part.second, ''), ':00')
                || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ
        )))[1],
        list_position(
            ['true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'],
            COLUMNS('^(freshtyre|ispersonalbest|deleted|inferred|isaccurate)$')
        ) <= 5,
        driver, drivernumber, team, compound, trackstatus, deletedreason, event_name, session_type,
        year, round_number, clock_is_nan, load_stamp
    FROM guarded
)
SELECT
    CASE WHEN clock_is_nan THEN 'nan'::DOUBLE ELSE time END AS session_time_sec,
    laptime AS lap_time_sec, pitouttime AS pit_out_time_sec, pitintime AS pit_in_time_sec,
    COLUMNS('^sector(\d)time$') AS "sector_\1_time_sec",
    COLUMNS('^sector(\d)sessiontime$') AS "sector_\1_session_time_sec",
    lapstarttime AS lap_start_time_sec, lapstartdate AS lap_start_date,
    driver, drivernumber AS driver_number, team, lapnumber AS lap_number, stint, position,
    COLUMNS('^speed(..)$') AS "speed_trap_\1",
    CASE WHEN compound NOT IN ('nan', 'None') THEN compound END AS tyre_compound,
    tyrelife AS tyre_life_laps, freshtyre AS is_fresh_tyre, trackstatus AS track_status,
    ispersonalbest AS is_personal_best, deleted AS is_deleted,
    CASE WHEN deletedreason NOT IN ('nan', '') THEN deletedreason END AS deleted_reason,
    inferred AS is_inferred, isaccurate AS is_accurate,
    year, round_number, event_name, session_type, loaded_at, load_stamp
FROM typed
