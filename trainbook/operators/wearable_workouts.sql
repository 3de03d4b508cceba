-- Band workouts.
-- needs: band_samples
SELECT subject_id, CAST(end_ts AS DATE) AS date,
       CAST(row_number() OVER (PARTITION BY subject_id, CAST(end_ts AS DATE) ORDER BY end_ts, sample_id) AS INTEGER) AS workout_number,
       label AS workout, value AS duration_min, distance_km, kcal, sample_id
FROM band_samples WHERE type = 'workout'
