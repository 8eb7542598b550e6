-- The pace on the merged laps, marked where the second delivery changed the race.
-- uses: latest_laps_merge
SELECT *
FROM (<<mart_driver_race_pace with stg_laps = latest_laps_merge>>)
JOIN (
    SELECT year, round_number, bool_or(action != 'kept') AS refreshed FROM latest_laps_merge GROUP BY ALL
) USING (year, round_number)
