-- Latest capture of every note path.
SELECT subject_id, folder, file, text, modified_at
FROM journal_files
QUALIFY row_number() OVER (PARTITION BY subject_id, folder, file ORDER BY modified_at DESC) = 1
