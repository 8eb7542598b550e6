-- The laps whose tyre data contradict the lap before.
-- uses: lap_steps
SELECT year, round_number, driver, lap_number, rule_name, stint, previous_stint
FROM (
    SELECT year, round_number, driver, later.lap_number, later.stint, earlier.stint AS previous_stint,
        later.stint NOT IN (earlier.stint, earlier.stint + 1) AS stint_jump,
        later.stint != earlier.stint AND coalesce(earlier.pit_in_time_sec, later.pit_out_time_sec) IS NULL
            AS stint_without_stop,
        later.stint = earlier.stint AND later.tyre_compound != earlier.tyre_compound AS compound_change,
        later.stint = earlier.stint AND later.tyre_life_laps - earlier.tyre_life_laps != 1 AS tyre_age_jump
    FROM lap_steps
) UNPIVOT (broken FOR rule_name IN (stint_jump, stint_without_stop, compound_change, tyre_age_jump))
WHERE broken
