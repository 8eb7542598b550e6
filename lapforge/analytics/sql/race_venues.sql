-- The races whose venue is known.
SELECT year, round_number, venue FROM race_calendar WHERE venue IS NOT NULL
