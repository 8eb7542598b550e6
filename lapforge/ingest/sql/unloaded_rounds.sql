-- The scheduled rounds that the raw table lacks.
SELECT * FROM race_calendar AS scheduled
ANTI JOIN raw_laps AS raw ON raw.year = scheduled.year::VARCHAR AND raw.round_number = scheduled.round_number::VARCHAR
