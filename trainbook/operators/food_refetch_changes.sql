-- Food days fetched more than once.
WITH f AS (SELECT DISTINCT * FROM food_days), g AS (
  SELECT subject_id, date, count(*) AS fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM f GROUP BY ALL HAVING count(*) >= 2
)
SELECT g.*, a.kcal AS first_kcal, b.kcal AS last_kcal, a.protein_g AS first_protein_g, b.protein_g AS last_protein_g,
       (a.kcal IS DISTINCT FROM b.kcal) OR (a.protein_g IS DISTINCT FROM b.protein_g)
       OR (a.carbs_g IS DISTINCT FROM b.carbs_g) OR (a.fat_g IS DISTINCT FROM b.fat_g) AS changed
FROM g JOIN f a ON a.subject_id = g.subject_id AND a.date = g.date AND a.fetched_at = g.first_fetched_at
JOIN f b ON b.subject_id = g.subject_id AND b.date = g.date AND b.fetched_at = g.last_fetched_at
