-- Staged rows of a known lap, numbered from the one that takes precedence.
-- uses: stg_laps
SELECT *, row_number() OVER () AS precedence
FROM (
    SELECT * FROM stg_laps
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL
    ORDER BY loaded_at DESC, COLUMNS(*) DESC NULLS LAST
)
