-- The values outside their accepted lists.
-- uses: model_rows
SELECT model, column_name, rejected_value, count(*) AS row_count, count(DISTINCT (year, round_number)) AS races
FROM (
    SELECT model, year, round_number, 'year' AS column_name, year::VARCHAR AS rejected_value
    FROM model_rows WHERE model = 'stg_laps' AND year NOT IN (2025, 2026)
    UNION ALL
    SELECT model, year, round_number, 'session_type', session_type
    FROM model_rows WHERE model = 'stg_laps' AND session_type != 'R'
    UNION ALL
    SELECT model, year, round_number, 'tyre_compound', tyre_compound
    FROM model_rows
    WHERE model IN ('stg_laps', 'mart_tyre_strategy')
        AND tyre_compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
)
GROUP BY ALL
