-- Frequency and slowdown of each status code per season.
-- uses: latest_laps, clean_laps
SELECT year, code::INTEGER AS status_code, count(*) AS laps, count(DISTINCT round_number) AS races,
    count(pit_in_time_sec) AS pit_entries,
    avg(lap_time_sec / typical) FILTER (typical > 0 AND pit_in_time_sec IS NULL AND pit_out_time_sec IS NULL)
        AS mean_time_ratio
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(track_status, '[1-7]'))) AS code FROM latest_laps)
LEFT JOIN (
    SELECT year, round_number, median(lap_time_sec) AS typical FROM clean_laps GROUP BY ALL
) USING (year, round_number)
GROUP BY ALL
