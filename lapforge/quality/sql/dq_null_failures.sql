-- The races in which a checked column holds nulls.
-- uses: null_counts
SELECT model, column_name, race.*, null_rows, race_rows FROM null_counts WHERE null_rows > 0
