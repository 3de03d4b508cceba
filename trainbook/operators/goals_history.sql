-- Versioned goals history.
WITH obs AS (
  SELECT DISTINCT subject_id, observed_at, kcal_training, protein_training, kcal_rest, protein_rest FROM goal_observations
), flagged AS (
  SELECT *, (row_number() OVER w = 1) OR (lag(kcal_training) OVER w IS DISTINCT FROM kcal_training) OR (lag(protein_training) OVER w IS DISTINCT FROM protein_training) OR (lag(kcal_rest) OVER w IS DISTINCT FROM kcal_rest) OR (lag(protein_rest) OVER w IS DISTINCT FROM protein_rest) AS opens
  FROM obs WINDOW w AS (PARTITION BY subject_id ORDER BY observed_at)
)
SELECT subject_id, observed_at AS version_from,
       lead(observed_at) OVER (PARTITION BY subject_id ORDER BY observed_at) AS version_to, kcal_training, protein_training, kcal_rest, protein_rest
FROM flagged WHERE opens
