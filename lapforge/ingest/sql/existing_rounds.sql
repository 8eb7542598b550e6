-- The rounds that the raw table names in plain integer text.
SELECT year::INTEGER AS year, round_number::BIGINT AS round_number, count(*) AS row_count
FROM raw_laps
WHERE regexp_full_match(year, '0|-?[1-9]\d{0,8}') AND regexp_full_match(round_number, '0|-?[1-9]\d{0,17}')
GROUP BY ALL
