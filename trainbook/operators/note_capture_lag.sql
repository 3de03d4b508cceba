-- Note capture lag.
-- needs: dated_notes, current_notes
SELECT d.folder, CAST(CAST(c.modified_at AS DATE) - d.date AS INTEGER) AS lag_days, count(*) AS notes, count(DISTINCT d.subject_id) AS subjects
FROM dated_notes d JOIN current_notes c ON c.subject_id = d.subject_id AND c.folder = d.folder AND c.file = d.file
GROUP BY ALL
