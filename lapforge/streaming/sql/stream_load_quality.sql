-- Rows that pass and fail the staging tests, per load.
-- uses: typed_laps
SELECT load_stamp, count(*) AS row_count, count(*) FILTER (rejected) AS rejected_rows,
    count(*) FILTER (has_null AND NOT rejected) AS null_rows, count(*) FILTER (bad AND NOT rejected) AS bad_value_rows,
    count(*) FILTER (NOT (rejected OR has_null OR bad)) AS good_rows
FROM (
    SELECT load_stamp, year IS NULL OR round_number IS NULL OR loaded_at IS NULL AS rejected,
        driver IS NULL OR lap_number IS NULL OR track_status IS NULL OR event_name IS NULL AS has_null,
        (year NOT IN (2025, 2026) OR session_type != 'R'
            OR tyre_compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')) IS TRUE AS bad
    FROM typed_laps
)
GROUP BY load_stamp
