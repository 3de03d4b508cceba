-- Every bullet of every current note, in order: each line is cut at its first colon.
-- needs: note_bodies, white_space
WITH numbered AS (
  SELECT subject_id, folder, file, unnest(string_split(body, chr(10))) AS line,
         generate_subscripts(string_split(body, chr(10)), 1) AS line_number
  FROM note_bodies
), marked AS (
  SELECT *, ltrim(line, (SELECT chars FROM white_space)) AS bullet FROM numbered WHERE contains(line, '::')
), cut AS (
  SELECT *, substr(bullet, 2, strpos(bullet, ':') - 2) AS before, substr(bullet, strpos(bullet, ':')) AS after
  FROM marked WHERE left(bullet, 1) IN ('-', '*')
)
SELECT subject_id, folder, file,
       CAST(row_number() OVER (PARTITION BY subject_id, folder, file ORDER BY line_number) AS INTEGER) AS field_number,
       trim(before, (SELECT chars FROM white_space)) AS name,
       rtrim(ltrim(substr(after, 3), ' ' || chr(9)), (SELECT chars FROM white_space)) AS value
FROM cut WHERE before <> '' AND starts_with(after, '::')
