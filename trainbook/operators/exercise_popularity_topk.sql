-- Top exercises per month.
-- needs: stage_sets
WITH c AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, exercise, count(DISTINCT subject_id) AS subjects, count(*) AS sets
  FROM stage_sets WHERE reps IS NOT NULL GROUP BY ALL
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY subjects DESC, sets DESC, exercise ASC) AS INTEGER) AS rank,
         exercise, subjects, sets
  FROM c
)
SELECT * FROM r WHERE rank <= 10
