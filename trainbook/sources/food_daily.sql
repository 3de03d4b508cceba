-- Current food totals per person and day.
SELECT subject_id, date, kcal, protein_g, carbs_g, fat_g
FROM food_days
QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY fetched_at DESC) = 1
