-- The cost of a stop per race, under green flag and otherwise.
-- uses: pit_stops, latest_laps
WITH against_field AS (
    SELECT year, round_number, driver, lap_number,
        lap_time_sec - median(lap_time_sec) FILTER (pit_in_time_sec IS NULL AND pit_out_time_sec IS NULL)
            OVER (PARTITION BY year, round_number, lap_number) AS lost
    FROM latest_laps
),
losses AS (
    SELECT year, round_number, driver, stop_number, under_green, pit_lane_ms, sum(lost) AS loss
    FROM pit_stops JOIN against_field USING (year, round_number, driver)
    WHERE against_field.lap_number - pit_stops.lap_number IN (0, 1)
    GROUP BY ALL HAVING count(lost) = 2
)
SELECT year, round_number, under_green, count(*) AS stops, median(loss) AS median_loss_sec, min(loss) AS min_loss_sec,
    median(pit_lane_ms) AS median_pit_lane_ms
FROM losses GROUP BY ALL
