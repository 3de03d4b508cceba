-- Unparsed tokens and lines.
-- needs: stage_sets, stage_workouts
SELECT 'set' AS kind, subject_id, date, file, exercise AS name, set_text AS text FROM stage_sets WHERE reps IS NULL
UNION ALL
SELECT 'workout', subject_id, date, file, workout, workout_text FROM stage_workouts
WHERE duration_min IS NULL AND distance_km IS NULL AND kcal IS NULL
