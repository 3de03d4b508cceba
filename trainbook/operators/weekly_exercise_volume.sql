-- Weekly volume per exercise.
-- needs: stage_sets
SELECT subject_id, CAST(date_trunc('week', date) AS DATE) AS week_start, exercise, count(*) AS sets, CAST(sum(reps) AS BIGINT) AS total_reps,
       sum(weight_kg * reps) AS volume_kg, count(DISTINCT date) AS sessions
FROM stage_sets WHERE reps IS NOT NULL GROUP BY ALL
