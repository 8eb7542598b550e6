-- The keys that occur more than once in a built table.
-- uses: model_rows
SELECT model, year, round_number, driver, lap_number, CASE WHEN model = 'mart_tyre_strategy' THEN stint END AS stint,
    count(*) AS row_count, count(DISTINCT loaded_at) AS loads
FROM model_rows
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(*) > 1
