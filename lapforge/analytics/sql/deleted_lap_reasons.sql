-- Deleted laps by venue, offence and corner.
-- uses: latest_laps, race_venues
SELECT venue,
    coalesce(nullif(trim(regexp_replace(ruling, '(?s)( AT CORNER | LAP ).*', ''), ' '), ''), 'UNKNOWN') AS offence,
    try_cast(regexp_extract(ruling, ' AT CORNER ([0-9]{1,3})([^0-9]|$)', 1) AS INTEGER) AS corner,
    count(*) AS deleted_laps, count(DISTINCT driver) AS drivers, count(DISTINCT (year, round_number)) AS races
FROM (SELECT *, upper(split_part(deleted_reason, ';', 1)) AS ruling FROM latest_laps WHERE is_deleted)
JOIN race_venues USING (year, round_number)
GROUP BY ALL
