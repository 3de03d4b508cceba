-- The raw goals row per person.
-- needs: current_notes, header_values
WITH notes AS (
  SELECT subject_id, folder, file FROM current_notes WHERE folder = '' AND file = 'Goals.md' AND text IS NOT NULL
), h AS (
  SELECT hv.* FROM header_values hv JOIN notes n USING (subject_id, folder, file)
)
SELECT s.subject_id,
       max(h.value) FILTER (WHERE h.key = 'kcal_training') AS kcal_training,
       max(h.value) FILTER (WHERE h.key = 'protein_training') AS protein_training,
       max(h.value) FILTER (WHERE h.key = 'kcal_rest') AS kcal_rest,
       max(h.value) FILTER (WHERE h.key = 'protein_rest') AS protein_rest
FROM subjects s LEFT JOIN h ON h.subject_id = s.subject_id
GROUP BY s.subject_id
