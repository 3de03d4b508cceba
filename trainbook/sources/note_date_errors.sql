-- Dated-folder notes with an impossible date or no text.
-- needs: current_notes
SELECT subject_id, folder, file,
       CASE WHEN substr(file, 1, 4) = '0000' OR TRY_CAST(substr(file, 1, 10) AS DATE) IS NULL THEN 'bad_date' ELSE 'no_text' END AS reason
FROM current_notes
WHERE folder IN ('Days', 'Workouts', 'Health') AND file LIKE '%.md'
  AND regexp_matches(file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND (substr(file, 1, 4) = '0000' OR TRY_CAST(substr(file, 1, 10) AS DATE) IS NULL OR text IS NULL)
