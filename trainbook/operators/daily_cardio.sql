-- Daily watch cardio.
-- needs: stage_workouts
SELECT subject_id, date,
       sum(duration_min) FILTER (WHERE NOT (contains(workout, 'strength') OR contains(workout, 'siłow'))) AS cardio_min,
       sum(distance_km) AS cardio_km, sum(kcal) AS workout_kcal
FROM stage_workouts GROUP BY subject_id, date
