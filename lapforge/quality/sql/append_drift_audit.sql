-- Where the append-only race summary differs from the one on current laps.
-- uses: mart_race_summary_append, latest_laps_merge
SELECT year, round_number, event_name, driver, team,
    CASE WHEN count(*) = 2 THEN 'differs' WHEN count(run_number) = 1 THEN 'extra' ELSE 'missing' END AS finding,
    max(total_laps) FILTER (run_number IS NOT NULL) AS stored_total_laps,
    max(total_laps) FILTER (run_number IS NULL) AS true_total_laps,
    max(pit_stop_count) FILTER (run_number IS NOT NULL) AS stored_pit_stop_count,
    max(pit_stop_count) FILTER (run_number IS NULL) AS true_pit_stop_count,
    max(finish_position) FILTER (run_number IS NOT NULL) AS stored_finish_position,
    max(finish_position) FILTER (run_number IS NULL) AS true_finish_position,
    max(fastest_lap_sec) FILTER (run_number IS NOT NULL) AS stored_fastest_lap_sec,
    max(fastest_lap_sec) FILTER (run_number IS NULL) AS true_fastest_lap_sec
FROM (
    SELECT * FROM mart_race_summary_append
    UNION ALL BY NAME
    SELECT * FROM (<<mart_race_summary with stg_laps = latest_laps_merge>>)
)
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) = count(DISTINCT (total_laps, pit_stop_count, finish_position, fastest_lap_sec))
