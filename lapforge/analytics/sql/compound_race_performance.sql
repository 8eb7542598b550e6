-- Use and pace of each compound per race.
-- uses: clean_laps
SELECT year, round_number, tyre_compound, count(*) AS clean_laps, count(DISTINCT driver) AS drivers,
    count(*) / sum(count(*)) OVER race AS lap_share,
    min(lap_time_sec) AS fastest_lap_sec, median(lap_time_sec) AS median_lap_sec,
    median(lap_time_sec) - min(median(lap_time_sec)) OVER race AS gap_to_best_sec
FROM clean_laps
WHERE tyre_compound IS NOT NULL
GROUP BY year, round_number, tyre_compound
WINDOW race AS (PARTITION BY year, round_number)
