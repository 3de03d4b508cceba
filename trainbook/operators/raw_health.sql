-- Raw watch days.
-- needs: dated_notes, header_values
SELECT d.subject_id, d.date, d.file,
       max(h.value) FILTER (WHERE h.key = 'sleep_h') AS sleep_h,
       max(h.value) FILTER (WHERE h.key = 'resting_hr') AS resting_hr,
       max(h.value) FILTER (WHERE h.key = 'steps') AS steps
FROM dated_notes d
LEFT JOIN header_values h ON h.subject_id = d.subject_id AND h.folder = d.folder AND h.file = d.file
WHERE d.folder = 'Health'
GROUP BY d.subject_id, d.date, d.file
