-- Monthly watch workouts per type.
-- needs: stage_workouts
SELECT subject_id, CAST(date_trunc('month', date) AS DATE) AS month, workout, count(*) AS sessions,
       sum(duration_min) AS minutes, sum(distance_km) AS km, sum(kcal) AS kcal
FROM stage_workouts GROUP BY ALL
