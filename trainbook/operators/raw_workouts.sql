-- Raw watch workouts: every part of a bullet is a row with its number and unit, then the parts are gathered again.
-- needs: dated_notes, note_fields, white_space
WITH bullets AS (
  SELECT subject_id, d.date, file, f.name, f.field_number, trim(f.value, (SELECT chars FROM white_space)) AS raw
  FROM dated_notes d JOIN note_fields f USING (subject_id, folder, file) WHERE folder = 'Health'
), cut AS (
  SELECT subject_id, file, field_number, unnest(string_split(raw, ',')) AS piece,
         generate_subscripts(string_split(raw, ','), 1) AS place FROM bullets
), starts AS (
  SELECT *, count(*) FILTER (WHERE place = 1 OR ltrim(piece, (SELECT chars FROM white_space)) <> piece)
            OVER (PARTITION BY subject_id, file, field_number ORDER BY place) AS part
  FROM cut
), parts AS (
  SELECT subject_id, file, field_number, part, lower(trim(string_agg(piece, ',' ORDER BY place), (SELECT chars FROM white_space))) AS text
  FROM starts GROUP BY ALL
), values_ AS (
  SELECT *, regexp_extract(text, '[a-z]*$') AS unit,
         replace(rtrim(regexp_replace(text, '[a-z]*$', ''), (SELECT chars FROM white_space)), ',', '.') AS number
  FROM parts WHERE text <> ''
), gathered AS (
  SELECT subject_id, file, field_number, bool_and(unit IN ('min', 'km', 'kcal') AND regexp_full_match(number, '[0-9]+([.][0-9]+)?')) AS good,
         arg_max(TRY_CAST(number AS DOUBLE), part) FILTER (WHERE unit = 'min') AS minutes,
         arg_max(TRY_CAST(number AS DOUBLE), part) FILTER (WHERE unit = 'km') AS km,
         arg_max(TRY_CAST(number AS DOUBLE), part) FILTER (WHERE unit = 'kcal') AS energy
  FROM values_ GROUP BY ALL
)
SELECT subject_id, date, file, name AS workout, field_number AS workout_number,
       if(good, minutes, NULL) AS duration_min, if(good, km, NULL) AS distance_km, if(good, energy, NULL) AS kcal, raw
FROM bullets LEFT JOIN gathered USING (subject_id, file, field_number)
