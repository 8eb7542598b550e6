-- Each team text with the most used spelling of its team.
-- uses: stg_laps
SELECT team, first_value(team) OVER (same ORDER BY row_count DESC, team) AS canonical_team, row_count,
    count(*) OVER same AS spellings
FROM (SELECT team, count(*) AS row_count FROM stg_laps WHERE team NOT IN ('', 'nan', 'None') GROUP BY team)
WINDOW same AS (PARTITION BY regexp_replace(trim(lower(nfc_normalize(team)), ' '), ' +', ' ', 'g'))
