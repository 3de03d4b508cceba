-- Raw gym sets: bullets cut at commas, each token cut at its x.
-- needs: dated_notes, note_fields, white_space
WITH pieces AS (
  SELECT subject_id, d.date, file, f.field_number, f.name AS exercise, unnest(string_split(f.value, ',')) AS piece,
         generate_subscripts(string_split(f.value, ','), 1) AS place
  FROM dated_notes d JOIN note_fields f USING (subject_id, folder, file) WHERE folder = 'Workouts'
), tokens AS (
  SELECT *, trim(piece, (SELECT chars FROM white_space)) AS raw FROM pieces
), sides AS (
  SELECT *, string_split(lower(raw), 'x') AS side FROM tokens WHERE raw <> ''
), texts AS (
  SELECT *, trim(side[-1], (SELECT chars FROM white_space)) AS reps_text,
         CASE WHEN len(side) = 2 THEN trim(regexp_replace(trim(side[1], (SELECT chars FROM white_space)), 'kg$', ''),
                                           (SELECT chars FROM white_space)) END AS load
  FROM sides
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(reps_text, '[0-9]+') AND len(side) <= 2
                  AND (load IS NULL OR regexp_full_match(load, '[0-9]+([.][0-9]+)?')) THEN TRY_CAST(reps_text AS INTEGER) END AS reps
  FROM texts
)
SELECT subject_id, date, file, exercise,
       CAST(row_number() OVER (PARTITION BY subject_id, file, field_number ORDER BY place) AS INTEGER) AS set_number,
       CASE WHEN reps IS NOT NULL THEN TRY_CAST(load AS DOUBLE) END AS weight_kg, reps, raw
FROM parsed
