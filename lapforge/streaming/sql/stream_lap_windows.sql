-- Activity and pace per session in sliding ten-minute windows.
SELECT year, round_number, session_type, window_start, count(*) AS laps,
    count(*) FILTER (regexp_matches(trackstatus, '[2-7]')) AS caution_laps, count(pitintime) AS pit_entries,
    min(laptime) / 1e6 AS fastest_lap_sec, avg(laptime) / 1e6 AS mean_lap_sec
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(lapstartdate)))
        - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM feed_laps WHERE lapstartdate IS NOT NULL
)
GROUP BY ALL
