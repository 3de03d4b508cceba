-- Current notes with text, a leading byte-order mark dropped and CRLF as LF.
-- needs: current_notes
SELECT subject_id, folder, file, regexp_replace(regexp_replace(text, '^\x{FEFF}', ''), '\r\n', chr(10), 'g') AS body
FROM current_notes
WHERE text IS NOT NULL
