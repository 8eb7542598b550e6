-- The feed's pit entries paired with their exits.
-- uses: offered_laps
SELECT DISTINCT year, round_number, driver, inlap.lap_number, inlap.pitintime AS pit_in_us,
    outlap.pitouttime AS pit_out_us, (pit_out_us - pit_in_us) / 1e6 AS pit_lane_sec
FROM offered_laps AS inlap JOIN offered_laps AS outlap USING (year, round_number, driver)
WHERE outlap.lap_number = inlap.lap_number + 1 AND pit_out_us > pit_in_us
