-- The typed rows that can be placed in a race and a load.
-- uses: typed_laps
SELECT * EXCLUDE (load_stamp)
FROM typed_laps
WHERE year IS NOT NULL AND round_number IS NOT NULL AND loaded_at IS NOT NULL
