-- Typed watch workouts.
-- needs: raw_workouts
SELECT subject_id, date, lower(regexp_replace(workout, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS workout, workout_number, duration_min, distance_km, kcal,
       raw AS workout_text, file
FROM raw_workouts
