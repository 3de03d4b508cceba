-- Raw check-ins.
-- needs: dated_notes, header_values
SELECT d.subject_id, d.date, d.file,
       max(h.value) FILTER (WHERE h.key = 'energy') AS energy,
       max(h.value) FILTER (WHERE h.key = 'mood') AS mood,
       max(h.value) FILTER (WHERE h.key = 'gut') AS gut,
       max(h.value) FILTER (WHERE h.key = 'sleep_h') AS sleep_h
FROM dated_notes d
LEFT JOIN header_values h ON h.subject_id = d.subject_id AND h.folder = d.folder AND h.file = d.file
WHERE d.folder = 'Days'
GROUP BY d.subject_id, d.date, d.file
