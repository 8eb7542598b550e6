-- The sum of each driver's best sectors and its rank.
-- uses: latest_laps
SELECT *, best_lap_ms - ideal_lap_ms AS unused_ms,
    (rank() OVER (PARTITION BY year, round_number ORDER BY ideal_lap_ms))::INTEGER AS ideal_rank
FROM (
    SELECT year, round_number, driver,
        (min(round(sector_1_time_sec * 1000)) + min(round(sector_2_time_sec * 1000))
            + min(round(sector_3_time_sec * 1000)))::BIGINT AS ideal_lap_ms,
        min(round(lap_time_sec * 1000))::BIGINT AS best_lap_ms
    FROM latest_laps WHERE is_accurate AND is_deleted IS NOT TRUE GROUP BY ALL
)
WHERE ideal_lap_ms IS NOT NULL
