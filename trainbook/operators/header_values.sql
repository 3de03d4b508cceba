-- Header keys and values of every current note.
-- needs: note_bodies
WITH blocks AS (
  SELECT subject_id, folder, file, regexp_extract(body, '(?s)^---(.*?)\n---', 1) AS block
  FROM note_bodies
  WHERE regexp_matches(body, '(?s)^---.*?\n---')
), lines AS (
  SELECT b.subject_id, b.folder, b.file, u.line, u.pos
  FROM blocks b, unnest(string_split(b.block, chr(10))) WITH ORDINALITY AS u(line, pos)
  WHERE strpos(u.line, ':') > 0
), pairs AS (
  SELECT subject_id, folder, file, pos,
         regexp_replace(split_part(line, ':', 1), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS key,
         regexp_replace(regexp_replace(substr(line, strpos(line, ':') + 1), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(?s) #.*', '') AS v1
  FROM lines
), unquoted AS (
  SELECT subject_id, folder, file, pos, key,
         regexp_replace(CASE WHEN length(v1) >= 2 AND ((v1 LIKE '"%"') OR (v1 LIKE '''%''')) THEN substr(v1, 2, length(v1) - 2) ELSE v1 END, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v2
  FROM pairs
)
SELECT subject_id, folder, file, key, CASE WHEN v2 IN ('', 'null', '~') THEN NULL ELSE v2 END AS value
FROM unquoted
QUALIFY row_number() OVER (PARTITION BY subject_id, folder, file, key ORDER BY pos DESC) = 1
