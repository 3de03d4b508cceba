-- Kept goals versions with their validity range.
-- needs: goals_history
WITH kept AS (SELECT * FROM goals_history WHERE len(list_filter([kcal_training, protein_training, kcal_rest, protein_rest], lambda t: t IS NOT NULL)) > 0),
first_ AS (SELECT subject_id, min(version_from) AS version_from, DATE '1900-01-01' AS open_start FROM kept GROUP BY subject_id)
SELECT kept.*, ifnull(open_start, kept.version_from::DATE) AS valid_from, ifnull(version_to::DATE, DATE '9999-12-31') AS valid_to
FROM kept LEFT JOIN first_ USING (subject_id, version_from)
