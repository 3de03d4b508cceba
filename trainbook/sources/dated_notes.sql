-- Current notes of the dated folders whose name starts with a real date.
-- needs: current_notes
SELECT subject_id, folder, file, TRY_CAST(substr(file, 1, 10) AS DATE) AS date, text
FROM current_notes
WHERE folder IN ('Days', 'Workouts', 'Health') AND file LIKE '%.md'
  AND regexp_matches(file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(file, 1, 4) <> '0000'
  AND TRY_CAST(substr(file, 1, 10) AS DATE) IS NOT NULL AND text IS NOT NULL
