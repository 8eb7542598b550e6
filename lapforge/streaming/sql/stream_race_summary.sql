-- The race summary once all laps have arrived.
-- uses: mart_race_summary
SELECT * FROM mart_race_summary
