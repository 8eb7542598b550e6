-- The race laps of unloaded rounds as text, without the load time. Doubles must print without exponent.
-- uses: unloaded_rounds
SELECT
    coalesce((COLUMNS('time$') / 1e6)::VARCHAR, 'nan'),
    coalesce(strftime(make_timestamp(epoch_us(lapstartdate)), '%Y-%m-%d %H:%M:%S.%g'), 'NaT') AS lapstartdate,
    coalesce(COLUMNS('^(driver|drivernumber|team|compound|trackstatus|deletedreason)$'), 'None'),
    coalesce(COLUMNS('^(lapnumber|stint|position|speed..|tyrelife)$')::VARCHAR, 'nan'),
    coalesce(['False', 'True'][1 + COLUMNS('^(freshtyre|ispersonalbest|deleted|inferred|isaccurate)$')::INT], 'None'),
    year::VARCHAR AS year, round_number::VARCHAR AS round_number, event_name, session_type
FROM feed_laps JOIN unloaded_rounds USING (year, round_number)
WHERE session_type = 'R'
