-- The raw plan row per person.
-- needs: current_notes, header_values
WITH notes AS (
  SELECT subject_id, folder, file FROM current_notes WHERE folder = '' AND file = 'Plan.md' AND text IS NOT NULL
), h AS (
  SELECT hv.* FROM header_values hv JOIN notes n USING (subject_id, folder, file)
)
SELECT s.subject_id,
       max(h.value) FILTER (WHERE h.key = 'monday') AS monday,
       max(h.value) FILTER (WHERE h.key = 'tuesday') AS tuesday,
       max(h.value) FILTER (WHERE h.key = 'wednesday') AS wednesday,
       max(h.value) FILTER (WHERE h.key = 'thursday') AS thursday,
       max(h.value) FILTER (WHERE h.key = 'friday') AS friday,
       max(h.value) FILTER (WHERE h.key = 'saturday') AS saturday,
       max(h.value) FILTER (WHERE h.key = 'sunday') AS sunday
FROM subjects s LEFT JOIN h ON h.subject_id = s.subject_id
GROUP BY s.subject_id
